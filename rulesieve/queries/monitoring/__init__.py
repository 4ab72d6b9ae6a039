"""Monitoring and reconciliation reports for the source data and stored results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rulesieve.operators import (
    consistency,
    label_reports,
    reconciliation,
    source_health,
)
from rulesieve.operators.calendars import days_between
from rulesieve.operators.labelling import build_hit_rows
from rulesieve.queries import inputs
from rulesieve.sinks.catalog import replace_table
from rulesieve.sources.label_codes import (
    label_codes_from_table,
    read_label_codes,
    write_label_codes,
)
from rulesieve.sources.tables import read_table
from rulesieve.storage import Workspace


def source_quality_report(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count data quality issues per load batch, and copy rows that cannot be fully labelled to a quarantine table."""
    messages = inputs.read_messages(spark, data_dir)
    workspace = workspace or Workspace(spark, "quality")
    replace_table(
        source_health.get_quarantined_rows(messages), workspace.table("quarantine")
    )
    return source_health.compute_batch_quality(messages)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message arrival lag, which determines the reprocessing window for late data."""
    return source_health.compute_arrival_lags(inputs.read_messages(spark, data_dir))


def redelivery_label_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labels lost when messages are deduplicated to their first or latest delivery."""
    return consistency.count_redelivery_losses(
        inputs.read_messages_to_label(spark, data_dir), inputs.rules(spark, data_dir)
    )


def freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upstream load against the two-hour freshness SLA for results."""
    return source_health.check_freshness(
        read_table(spark, data_dir, "batch_log"), inputs.read_messages(spark, data_dir)
    )


def backfill_gaps(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2021, 1, 1),
    end: date = date(2022, 2, 1),
) -> DataFrame:
    """Find the days that need a backfill or contain stale batches."""
    calendar = days_between(spark, start, end)
    return reconciliation.compute_day_status(
        calendar,
        inputs.read_messages(spark, data_dir),
        inputs.master_hits(spark, data_dir),
    )


def result_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the master table against hits recomputed from the source, partition by partition."""
    recomputed_df = build_hit_rows(
        inputs.read_messages_to_label(spark, data_dir), inputs.rules(spark, data_dir)
    )
    return reconciliation.reconcile_results(
        inputs.master_hits(spark, data_dir), recomputed_df
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode stored labels with the short codes from the TOML label map, and report unmapped labels."""
    path = Workspace(spark, "codes").path("label_codes.toml")
    write_label_codes(
        spark, path, label_codes_from_table(read_table(spark, data_dir, "label_codes"))
    )
    return label_reports.encode(
        inputs.master_hits(spark, data_dir), read_label_codes(spark, path)
    )


def label_slot_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hits and phones per label by month, time slot and weekend flag, with all subtotals."""
    return label_reports.rollup_by_slot(inputs.master_hits(spark, data_dir))


def label_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a label's volume spikes or drops relative to its trailing four weeks."""
    return label_reports.detect_volume_anomalies(inputs.master_hits(spark, data_dir))


def label_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the label distribution."""
    return label_reports.compute_label_drift(inputs.master_hits(spark, data_dir))


def label_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits into episodes per phone and label, such as a period of arrears."""
    return label_reports.sessionize_hits(inputs.master_hits(spark, data_dir))


def label_transitions(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Report transitions between labels on the same phone, to identify leading indicators."""
    return label_reports.compute_label_transitions(
        inputs.master_hits(spark, data_dir), within_days
    )


def approx_label_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per label and month, and use them to estimate monthly and cumulative distinct phone counts."""
    sketches = label_reports.build_reach_sketches(inputs.master_hits(spark, data_dir))
    return label_reports.estimate_reach(
        replace_table(sketches, Workspace(spark, "reach").table("reach_summaries"))
    )


def approx_hit_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of hits per phone for each label, to set caps and bins for features."""
    return label_reports.estimate_hit_count_quantiles(
        inputs.master_hits(spark, data_dir)
    )
