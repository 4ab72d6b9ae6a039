"""A text classifier trained on manual reviews, as a challenger model to the rules."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_max, col, lit, when

from rulesieve.functions.literals import literal_array, create_literal_df
from rulesieve.learning.features import (
    NO_LABEL,
    build_training_examples,
    collect_distinct_labels,
    with_text_features,
)
from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.storage import read_text, write_text

# A label is predicted if its probability is at least this fraction of the highest probability.
_MIN_TOP_SCORE_RATIO = 0.3
_REG_PARAM = 0.001
_MAX_ITERATIONS = 20


@dataclass(frozen=True)
class TextClassifier:
    """A single multinomial model for all labels, so the number of training passes does not grow with the label count.

    A multi-label message is a training example for each of its labels, so the model splits its probability among them.
    """

    classes: list[str]
    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, reviewed_df: DataFrame) -> TextClassifier:
        """Train on materialized ``msg`` and ``verdict`` rows. If they have no labels, the classifier never predicts one."""
        classes = [NO_LABEL, *collect_distinct_labels(reviewed_df, "verdict")]
        if len(classes) == 1:
            return cls(classes, None)
        estimator = LogisticRegression(
            family="multinomial",
            regParam=_REG_PARAM,
            standardization=False,
            fitIntercept=False,
            maxIter=_MAX_ITERATIONS,
        )
        # MLlib ignores a token present in every example. Adding an empty, unlabelled text prevents that.
        empty_text_df = create_literal_df(
            reviewed_df.sparkSession, [("", [])], "msg string, verdict array<string>"
        )
        examples_df = ensure_parallelism(
            reviewed_df.select("msg", "verdict").union(empty_text_df)
        )
        return cls(
            classes,
            estimator.fit(build_training_examples(examples_df, "verdict", classes)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        classes = json.loads(read_text(spark, f"{path}/classes.json"))
        return cls(
            classes,
            LogisticRegressionModel.load(f"{path}/model") if len(classes) > 1 else None,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory. The class list is written last, so a partial save cannot be loaded."""
        if self.model is not None:
            self.model.save(f"{path}/model")
        write_text(spark, f"{path}/classes.json", json.dumps(self.classes))

    def predict(self, messages: DataFrame) -> DataFrame:
        """Add ``predicted_labels``, a sorted comma-separated list, in a single pass with no shuffle."""
        if self.model is None:
            return messages.withColumn("predicted_labels", lit(NO_LABEL))
        scored_df = self.model.transform(with_text_features(messages))
        probs, max_prob = col("chances"), col("best")
        likely_labels = F.filter(
            literal_array(self.classes),
            lambda _, index: (index > 0)
            & (probs[index] >= _MIN_TOP_SCORE_RATIO * max_prob),
        )
        predicted_labels = when(
            probs[0] < max_prob, array_join(likely_labels, ",")
        ).otherwise(NO_LABEL)
        return (
            scored_df.withColumn("chances", vector_to_array("probability"))
            .withColumn("best", array_max("chances"))
            .select(*messages.columns, predicted_labels.alias("predicted_labels"))
        )
