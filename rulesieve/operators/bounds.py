"""Collect small datasets, such as configuration, to the driver with a row limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


class LimitExceeded(ValueError):
    """Raised when data exceeds a job's size limit, instead of silently truncating it."""


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Return all rows of ``df``, or raise LimitExceeded if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise LimitExceeded(f"more than {limit:,} {description}")
    return rows
