"""Reconcile stored results against the source and against recomputed results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from rulesieve.functions.labels import format_labels, parse_labels
from rulesieve.sources.tables import PARTITION_COLUMNS


def count_old_and_new_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row with its ``old_rows`` and ``new_rows`` counts. The comparison is null-safe.

    Uses a single aggregation instead of a join, so duplicates are partially aggregated before the shuffle.
    """
    combined = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    is_new = col("is_new")
    return combined.groupBy(*old_df.columns).agg(
        count_if(~is_new).alias("old_rows"), count_if(is_new).alias("new_rows")
    )


def compare_multisets(
    old_df: DataFrame, new_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count ``old_rows``, ``new_rows`` and ``matched_rows`` per group, matching equal rows one-to-one."""
    return (
        count_old_and_new_rows(old_df, new_df)
        .groupBy(*group_cols)
        .agg(
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
            F.sum(least("old_rows", "new_rows")).alias("matched_rows"),
        )
    )


def reconcile_results(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Report whether stored and fresh hit rows match in each partition, ignoring label order."""
    normalized_labels = format_labels(parse_labels("rule_hit"))
    old_df, new_df = (
        df.withColumn("rule_hit", normalized_labels) for df in (stored, fresh)
    )
    return compare_multisets(old_df, new_df, PARTITION_COLUMNS).select(
        *PARTITION_COLUMNS,
        col("old_rows").alias("stored_rows"),
        col("new_rows").alias("fresh_rows"),
        "matched_rows",
        (greatest("old_rows", "new_rows") == col("matched_rows")).alias("in_sync"),
    )


def find_changed_partitions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the created, dropped and replaced partitions, with their removed and added row counts."""
    outcome = (
        when(col("old_rows") == 0, "created")
        .when(col("new_rows") == 0, "dropped")
        .otherwise("replaced")
    )
    return (
        compare_multisets(old_df, new_df, PARTITION_COLUMNS)
        .filter(greatest("old_rows", "new_rows") > col("matched_rows"))
        .select(
            *PARTITION_COLUMNS,
            "old_rows",
            "new_rows",
            (col("old_rows") - col("matched_rows")).alias("removed_rows"),
            (col("new_rows") - col("matched_rows")).alias("added_rows"),
            outcome.alias("outcome"),
        )
    )


def compute_day_status(
    calendar: DataFrame, source: DataFrame, stored: DataFrame
) -> DataFrame:
    """Report whether the stored results cover the source batches for each ``the_date`` in the calendar."""
    in_date_range = col("the_date").between(
        *calendar.agg(F.min("the_date"), F.max("the_date")).first()
    )
    batch_counts = count_old_and_new_rows(
        *(
            df.filter(in_date_range).select(*PARTITION_COLUMNS)
            for df in (stored, source)
        )
    )
    daily_counts = batch_counts.groupBy("the_date").agg(
        F.sum("new_rows").alias("source_rows"),
        F.sum("old_rows").alias("stored_rows"),
        count_if(col("old_rows") == 0).alias("missing_batches"),
        count_if(col("new_rows") == 0).alias("stale_batches"),
    )
    status = (
        when(col("source_rows") + col("stored_rows") == 0, "empty")
        .when(col("stored_rows") == 0, "never_run")
        .when(col("missing_batches") > 0, "incomplete")
        .when(col("stale_batches") > 0, "stale")
        .otherwise("done")
    )
    return (
        calendar.join(daily_counts, "the_date", "left")
        .fillna(0)
        .withColumn("status", status)
    )
