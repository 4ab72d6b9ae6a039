"""Scores that flag likely rule errors for review: false positives and false negatives."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_max,
    array_position,
    avg,
    col,
    element_at,
    exp,
    greatest,
    length,
    lit,
    size,
)

from rulesieve.functions.labels import parse_labels
from rulesieve.functions.literals import literal_array
from rulesieve.learning.features import (
    NO_LABEL,
    build_training_examples,
    collect_distinct_labels,
    with_text_features,
)
from rulesieve.learning.scoring import (
    SCORE_DIGITS,
    area_under_roc,
    fit_predict_probability,
)
from rulesieve.operators.distribution import lookup_join
from rulesieve.operators.labelling import get_labelled_rows
from rulesieve.operators.rules import RuleSet
from rulesieve.operators.verdicts import verdicts, with_given_labels
from rulesieve.storage import materialize

_REJECTION_REG_PARAM = 0.02


def score_false_hits(
    reviewed_df: DataFrame, messages: DataFrame, rules: RuleSet
) -> DataFrame:
    """Estimate, for each labelled message, the probability that manual review would reject one of its labels.

    The model is trained on the text of the messages in ``reviewed_df`` that the rules label.
    """
    train_df, hits_df = (
        with_text_features(get_labelled_rows(df, rules))
        for df in (reviewed_df, messages)
    )
    is_rejected = size(array_except(parse_labels("rule_hit"), "verdict")) > 0
    scored_df = fit_predict_probability(
        train_df.withColumn("outcome", is_rejected),
        hits_df,
        "reject_score",
        _REJECTION_REG_PARAM,
    )
    return scored_df.select("row_key", "msg", "rule_hit", "reject_score")


def suggest_missed_hits(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Suggest the most likely label, with a ``score``, for each distinct unlabelled message.

    Naive Bayes trains in a single pass and, unlike a more flexible model, cannot overfit to the missed
    phrasings as a signal for "no label". The score is the sigmoid of the log-odds of the suggested label
    against no label, normalized by character count so that long texts are not favoured.
    """
    texts_df = materialize(
        with_given_labels(
            messages.select("row_key", "msg").dropna(subset="msg").distinct(), rules
        )
    )
    unlabelled_df = texts_df.filter(size("given") == 0).drop("given")
    labels = collect_distinct_labels(texts_df, "given")
    if not labels:
        return unlabelled_df.withColumns(
            {"suggested_label": lit(None).cast("string"), "score": lit(0.0)}
        )

    model = NaiveBayes().fit(
        build_training_examples(texts_df, "given", [NO_LABEL, *labels])
    )
    label_scores = F.slice("evidence", 2, len(labels))
    top_score = array_max(label_scores)
    suggested_label = element_at(
        literal_array(labels), array_position(label_scores, top_score).cast("int")
    )
    margin = (top_score - col("evidence")[0]) / greatest(length("msg"), lit(1))
    return (
        model.transform(with_text_features(unlabelled_df))
        .withColumn("evidence", vector_to_array("rawPrediction"))
        .select(
            "row_key",
            "msg",
            suggested_label.alias("suggested_label"),
            F.round(1 / (1 + exp(-margin)), SCORE_DIGITS).alias("score"),
        )
    )


def evaluate_suggestions(
    suggestions: DataFrame, reviews: DataFrame
) -> tuple[float | None, float | None]:
    """Return suggestion accuracy on reviewed false negatives, and the ROC AUC of the score for detecting them."""
    reviewed_df = materialize(
        lookup_join(suggestions.drop("msg"), verdicts(reviews), ["row_key"]).select(
            "score",
            (size("verdict") > 0).alias("outcome"),
            array_contains("verdict", col("suggested_label"))
            .eqNullSafe(True)
            .cast("int")
            .alias("right"),
        )
    )
    return reviewed_df.filter("outcome").agg(avg("right")).first()[0], area_under_roc(
        reviewed_df, "score"
    )
