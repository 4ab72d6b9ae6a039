"""Streaming jobs that process all available files and then stop. Each returns its output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rulesieve.queries import inputs
from rulesieve.sinks.partitioned import fill_null_partition_values
from rulesieve.sources.tables import TABLE_COLUMNS, table_path
from rulesieve.storage import Workspace
from rulesieve.streaming import aggregates, feeds, freshness
from rulesieve.streaming.runs import StreamRunner, read_parquet_stream


def stream_label_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label messages as their files land, appending the hits to a partitioned table."""
    job = partial(feeds.label_continuously, rules=inputs.rules(spark, data_dir))
    return fill_null_partition_values(_run_available_now(spark, data_dir, job))


def stream_label_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each labelled message once, deduplicating rows that are repeated or redelivered upstream."""
    job = partial(feeds.label_once, rules=inputs.rules(spark, data_dir))
    return _run_available_now(spark, data_dir, job).drop("version")


def stream_cohort_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route newly labelled messages to every customer whose cohort and lookback window include them."""
    job = partial(
        feeds.feed_cohorts,
        rules=inputs.rules(spark, data_dir),
        cohort=inputs.load_cohort(spark, data_dir),
    )
    return fill_null_partition_values(_run_available_now(spark, data_dir, job)).drop(
        "increment"
    )


def stream_hourly_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts per label and hour of receipt, updating them when late data arrives."""
    return _run_available_now(
        spark,
        data_dir,
        partial(aggregates.count_hourly, rules=inputs.rules(spark, data_dir)),
    )


def stream_mobile_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each phone's accumulated labels, hit count and latest labelled message."""
    return _run_available_now(
        spark,
        data_dir,
        partial(aggregates.profile_phones, rules=inputs.rules(spark, data_dir)),
    )


def stream_hit_bursts(
    spark: SparkSession, data_dir: str, label: str = "otp", max_gap_seconds: int = 1_800
) -> DataFrame:
    """Detect bursts of one-time codes on a phone, a sign of account abuse or of many loan applications."""
    rules = inputs.rules(spark, data_dir)
    job = partial(
        aggregates.detect_bursts,
        rules=rules,
        label=label,
        max_gap_seconds=max_gap_seconds,
    )
    return _run_available_now(spark, data_dir, job)


def stream_freshness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the scheduler log and alert when a partition is not labelled within two hours of landing."""
    return _run_available_now(
        spark, data_dir, freshness.alert_on_overdue, source="batch_log"
    )


def _run_available_now(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    source: str = "sms_messages",
) -> DataFrame:
    workspace = Workspace(spark, "stream")
    stream_df = read_parquet_stream(
        spark, table_path(data_dir, source), TABLE_COLUMNS[source]
    )
    table = workspace.table("result")
    job(
        stream_df, table=table, run=StreamRunner(workspace.path("progress"))
    ).awaitTermination()
    return spark.table(table)
