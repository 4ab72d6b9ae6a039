"""Clustering phones by the distribution of labels they receive."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    lit,
    struct,
    transform,
)

from rulesieve.functions.labels import is_non_empty, parse_labels
from rulesieve.learning.features import sparse_vector
from rulesieve.storage import materialize

_MAX_ITERATIONS = 20
_CONVERGENCE_TOLERANCE = 0.01


def segment_phones(
    hits: DataFrame, num_segments: int, seed: int, starts: int = 3
) -> DataFrame:
    """Return each labelled phone's ``label_hits`` and its ``segment``, assigned by k-means on label proportions.

    K-means can converge to a poor local optimum, so it is run ``starts`` times and the lowest-cost model is kept.
    """
    labels_df = hits.filter(is_non_empty("mobile_id")).select(
        "mobile_id", explode(parse_labels("rule_hit")).alias("label")
    )
    counts_df = materialize(labels_df.groupBy("mobile_id", "label").count())
    if counts_df.isEmpty():
        return counts_df.select(
            "mobile_id", col("count").alias("label_hits"), lit(0).alias("segment")
        )

    indexer = StringIndexer(
        inputCol="label", outputCol="place", stringOrderType="alphabetAsc"
    ).fit(counts_df)
    entries = array_sort(
        collect_list(struct(col("place").cast("int").alias("place"), "count"))
    )
    by_phone = indexer.transform(counts_df).groupBy("mobile_id")
    phones_df = by_phone.agg(
        F.sum("count").alias("label_hits"), entries.alias("entries")
    )
    proportions = transform("entries.count", lambda count: count / col("label_hits"))
    features = sparse_vector(
        len(indexer.labelsArray[0]), "entries.place", proportions
    ).alias("features")
    features_df = materialize(phones_df.select("mobile_id", "label_hits", features))
    estimator = KMeans(
        k=num_segments,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    models = (estimator.setSeed(seed + run).fit(features_df) for run in range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        "mobile_id", "label_hits", "segment"
    )
