"""Binary classifiers over token features, and evaluation metrics."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    count_if,
    lit,
    size,
    try_divide,
)

from rulesieve.storage import materialize

# Scores are rounded, because their last digits depend on the order in which tasks finish.
SCORE_DIGITS = 6
_MAX_ITERATIONS = 20


def fit_predict_probability(
    train_df: DataFrame, predict_df: DataFrame, output_col: str, reg_param: float
) -> DataFrame:
    """Fit a logistic regression of ``outcome`` on ``features`` and add its probability to ``predict_df`` as ``output_col``.

    If either class is missing from the training data, no model is fitted and every row gets the same probability.
    """
    examples_df = materialize(
        train_df.select("features", col("outcome").cast("double").alias("label"))
    )
    num_rows, num_positives = examples_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if num_positives in (0, num_rows):
        return predict_df.withColumn(
            output_col, lit((num_positives + 1) / (num_rows + 2))
        )
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=_MAX_ITERATIONS
    )
    scored_df = estimator.fit(examples_df).transform(predict_df)
    return scored_df.select(
        *predict_df.columns,
        F.round(vector_to_array("probability")[1], SCORE_DIGITS).alias(output_col),
    )


def area_under_roc(scored_df: DataFrame, score_col: str) -> float | None:
    """Return the ROC AUC of ``score_col`` against ``outcome``, or None unless both classes are present."""
    if scored_df.select("outcome").distinct().count() < 2:
        return None
    examples_df = scored_df.select(
        score_col, col("outcome").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
        examples_df
    )


def micro_f1(reviewed_df: DataFrame) -> float | None:
    """Return the micro-averaged F1 of the ``given`` label arrays against the ``verdict`` label arrays."""
    true_positives = F.sum(size(array_intersect("given", "verdict")))
    return reviewed_df.agg(
        try_divide(2 * true_positives, F.sum(size("given") + size("verdict")))
    ).first()[0]
