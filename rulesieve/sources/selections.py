"""Partition filters that select the input of a run.

Each predicate references only ``the_date`` and ``file_no``, so on a partitioned table Spark
applies partition pruning and reads only the matching files.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from rulesieve.functions.literals import is_one_of

# Sentinel argument values that select a customer upload or entire dates instead of a single batch.
CUSTOMER_DATE = "customer"
ALL_FILES = "all"


class Partition(NamedTuple):
    the_date: str
    file_no: str


def select_all() -> Column:
    return lit(True)


def batches_of_day(the_date: str, file_pattern: str) -> Column:
    """Select the batches on ``the_date`` whose name contains a match for ``file_pattern``."""
    return (col("the_date") == the_date) & col("file_no").rlike(file_pattern)


def dates_matching(date_pattern: str) -> Column:
    """Select all batches whose date contains a match for ``date_pattern``."""
    return col("the_date").rlike(date_pattern)


def upload(file_no: str) -> Column:
    """Select all rows with the given ``file_no``, with or without a date."""
    return col("file_no") == file_no


def dated_rows_of_batch(file_no: str) -> Column:
    """Select the rows of one batch that have a non-blank date, whether or not the date is valid."""
    return upload(file_no) & col("the_date").rlike(r"[^\n]")


def days(dates: Iterable[str]) -> Column:
    """Select all batches on the given dates, compared as strings."""
    return is_one_of("the_date", dates)


def partitions(pairs: Iterable[Partition]) -> Column:
    """Select exactly the given partitions. The date filter comes first because a catalog or file index can prune on it."""
    # The length prefix prevents key collisions such as ("ab", "c") and ("a", "bc").
    date_by_key = {
        f"{len(the_date)}:{the_date}{file_no}": the_date for the_date, file_no in pairs
    }
    return days(date_by_key.values()) & is_one_of(
        "concat(length(the_date), ':', the_date, file_no)", date_by_key
    )


def selection_from_arguments(
    the_date: str, file_no: str, is_test: bool = False
) -> tuple[str, Column]:
    """Return the run mode and input filter for the given command-line arguments."""
    if is_test:
        return "test", select_all()
    if the_date == CUSTOMER_DATE:
        return "customer", upload(file_no)
    if file_no == ALL_FILES:
        return "bulk", dates_matching(the_date)
    return "batch", batches_of_day(the_date, file_no)
