"""Date ranges and date samples for backfills and audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, pmod, xxhash64


def days_between(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one ``the_date`` row per day in ``[start, end)``. The result is empty if ``end <= start``."""
    return spark.range(max(0, (end - start).days)).select(_add_days(start, col("id")))


def sample_days(
    spark: SparkSession, num_samples: int, min_date: date, max_date: date, seed: int
) -> DataFrame:
    """Sample days uniformly with replacement from ``[min_date, max_date]``, as ``draw_no`` and ``the_date``."""
    if num_samples < 0 or max_date < min_date:
        raise ValueError(
            f"cannot draw {num_samples} days from {min_date} through {max_date}"
        )
    offset = pmod(xxhash64(lit(seed), "id"), lit((max_date - min_date).days + 1))
    return spark.range(1, num_samples + 1).select(
        col("id").cast("int").alias("draw_no"), _add_days(min_date, offset)
    )


def _add_days(start: date, days: Column) -> Column:
    return (
        date_add(lit(start.isoformat()).cast("date"), days.cast("int"))
        .cast("string")
        .alias("the_date")
    )
