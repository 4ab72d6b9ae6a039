"""Models for evaluating and improving the rules and for measuring the labels' predictive value."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rulesieve.functions.labels import parse_labels
from rulesieve.functions.literals import create_literal_df
from rulesieve.learning import cohort_risk, hit_scores, segments
from rulesieve.learning.scoring import micro_f1
from rulesieve.learning.text_classifier import TextClassifier
from rulesieve.queries import inputs
from rulesieve.sinks.catalog import replace_table
from rulesieve.sources.tables import read_table
from rulesieve.storage import Workspace, materialize

log = logging.getLogger(__name__)


def learn_missed_hits(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Suggest a label for each unlabelled message using a model trained on rule hits.

    Manual reviews are used only for evaluation; the metrics are saved to the workspace's ``measures`` table.
    """
    messages = inputs.read_messages(spark, data_dir)
    rules = inputs.rules(spark, data_dir)
    suggestions = materialize(hit_scores.suggest_missed_hits(messages, rules))
    accuracy, roc_auc = hit_scores.evaluate_suggestions(
        suggestions, inputs.read_reviews(spark, data_dir)
    )
    _save_metrics(
        workspace or Workspace(spark, "suggestions"),
        right_share=accuracy,
        area_under_roc=roc_auc,
    )
    return suggestions


def learn_cohort_risk(
    spark: SparkSession,
    data_dir: str,
    label: str = "arrears",
    horizon_days: int = 60,
    learn_before: date = date(2021, 9, 1),
    scored_days: tuple[date, date] = (date(2021, 11, 1), date(2021, 11, 25)),
) -> DataFrame:
    """Predict each member's arrears risk from their look-back history, to show lenders its predictive value."""
    hits = inputs.master_hits(spark, data_dir)
    cohort = inputs.load_cohort(spark, data_dir)
    back_date = col("back_date")
    training_filter = back_date < learn_before
    scoring_filter = back_date.between(*scored_days)
    return cohort_risk.predict_risk(
        hits, cohort, label, horizon_days, training_filter, scoring_filter
    )


def learn_mobile_segments(
    spark: SparkSession, data_dir: str, segment_count: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster phones into segments by their label distribution."""
    return segments.segment_phones(
        inputs.master_hits(spark, data_dir), segment_count, seed
    )


def _save_metrics(workspace: Workspace, **metrics: float | None) -> None:
    table = workspace.table("measures")
    replace_table(
        create_literal_df(
            workspace.spark, metrics.items(), "measure string, value double"
        ),
        table,
    )
    log.info("%s holds %s", table, metrics)
