"""Data quality and freshness checks for upstream message loads."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rulesieve.functions.calendar import load_day, format_month, valid_day, valid_time
from rulesieve.functions.labels import is_non_empty
from rulesieve.sources.tables import PARTITION_COLUMNS

# Maximum time allowed between a partition landing and its results being available.
FRESHNESS_SLA = timedelta(hours=2)


def quarantine_reasons() -> Column:
    """Return the comma-separated reasons a message cannot be fully labelled, or an empty string if none apply."""
    return concat_ws(
        ",",
        when(valid_day("the_date").isNull(), "bad_date"),
        when(col("event_time").isNull(), "null_event_time"),
        when(col("msg").isNull(), "null_msg"),
    )


def get_quarantined_rows(messages: DataFrame) -> DataFrame:
    """Return the rows that cannot be fully labelled, with an added ``reasons`` column."""
    return messages.withColumn("reasons", quarantine_reasons()).filter(
        col("reasons") != ""
    )


def compute_batch_quality(messages: DataFrame) -> DataFrame:
    """Count the total rows and the rows failing each data quality check per load batch."""
    day = valid_day("the_date")
    event_time = valid_time("event_time")
    failure_conditions = {
        "bad_date": day.isNull(),
        "bad_time": event_time.isNull(),
        "date_mismatch": day != event_time.substr(1, 10).cast("date"),
        "no_phone": ~is_non_empty("mobile_id"),
        "no_text": ~is_non_empty("msg"),
        "quarantined": quarantine_reasons() != "",
    }
    counts = messages.groupBy("file_no").agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        (count("*") - count_distinct("row_key")).alias("repeated_keys"),
    )
    return counts.select(*counts.columns[:-2], "repeated_keys", "quarantined")


def compute_arrival_lags(messages: DataFrame) -> DataFrame:
    """Compute the monthly distribution of days from message receipt to first load, with the cumulative share."""
    dated = messages.select(
        "row_key",
        valid_day("the_date").alias("day"),
        load_day("file_no").alias("loaded"),
    )
    first_loads = (
        dated.dropna(subset=["day", "loaded"])
        .groupBy("row_key", "day")
        .agg(F.min("loaded").alias("loaded"))
    )
    lags = first_loads.groupBy(
        format_month("day").alias("year_month"),
        datediff("loaded", "day").alias("lag_days"),
    ).agg(count("*").alias("messages"))
    month_window = Window.partitionBy("year_month")
    cumulative_count = F.sum("messages").over(month_window.orderBy("lag_days"))
    return lags.withColumn(
        "arrived_share", cumulative_count / F.sum("messages").over(month_window)
    )


def find_pending_partitions(batch_log: DataFrame) -> DataFrame:
    """Return the partitions that have not finished since they last landed, with their latest ``landed_at``."""
    latest = batch_log.groupBy(*PARTITION_COLUMNS).agg(
        F.max(when(col("stage") == "landed", col("logged_at"))).alias("landed_at"),
        F.max(when(col("stage") == "finished", col("logged_at"))).alias("finished_at"),
    )
    is_finished = (col("finished_at") >= col("landed_at")).eqNullSafe(True)
    return latest.filter(col("landed_at").isNotNull() & ~is_finished).drop(
        "finished_at"
    )


def get_landing_outcomes(batch_log: DataFrame) -> DataFrame:
    """Return each distinct landing with the partition's next ``finished_at`` and the ``failures`` in between.

    Both are computed over one reverse-chronological window per partition, which avoids a self-join of the log.
    """
    events = batch_log.groupBy(*PARTITION_COLUMNS, "logged_at").agg(
        *(
            bool_or(col("stage") == stage).alias(stage)
            for stage in ("landed", "finished", "failed")
        )
    )
    reverse_window = Window.partitionBy(*PARTITION_COLUMNS).orderBy(desc("logged_at"))
    failure_flag = col("failed").cast("long")
    with_failure_counts = events.withColumn(
        "failures_ahead", F.sum(failure_flag).over(reverse_window)
    )
    failures_after = (col("failures_ahead") - failure_flag).alias("failures_after")
    finish_event = when(col("finished"), struct("logged_at", failures_after))
    return (
        with_failure_counts.withColumn(
            "finish", F.min(finish_event).over(reverse_window)
        )
        .filter("landed")
        .select(
            *PARTITION_COLUMNS,
            col("logged_at").alias("landed_at"),
            col("finish.logged_at").alias("finished_at"),
            (col("failures_ahead") - coalesce("finish.failures_after", lit(0))).alias(
                "failures"
            ),
        )
    )


def sla_deadline(landed_at: str) -> Column:
    """Return a landing's SLA deadline, using elapsed time so that the session time zone has no effect."""
    return timestamp_micros(
        unix_micros(landed_at) + FRESHNESS_SLA // timedelta(microseconds=1)
    )


def check_freshness(batch_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each landing's freshness SLA status and its partition's message count."""
    message_counts = messages.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("messages")
    )
    finished_at = col("finished_at")
    status = (
        when(finished_at.isNull(), "open")
        .when(finished_at <= sla_deadline("landed_at"), "on_time")
        .otherwise("late")
    )
    return (
        get_landing_outcomes(batch_log)
        .join(message_counts, list(PARTITION_COLUMNS), "left")
        .select(
            *PARTITION_COLUMNS,
            "landed_at",
            "finished_at",
            expr(
                "(unix_micros(finished_at) - unix_micros(landed_at)) DIV 1000000"
            ).alias("delay_seconds"),
            status.alias("status"),
            "failures",
            coalesce("messages", lit(0)).alias("messages"),
        )
    )
