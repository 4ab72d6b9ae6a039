"""Extract customer cohorts from the master result table.

A member is a phone with a look-back date. Each member is exploded into the few months that its
look-back window overlaps, which turns a range join into a single equi-join on phone and month.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    col,
    collect_set,
    date_sub,
    datediff,
    explode,
    last_day,
    least,
    length,
    lit,
    sequence,
    substr,
    transform,
    when,
)

from rulesieve.functions.calendar import (
    month_number,
    month_start,
    format_month,
    valid_day,
)
from rulesieve.functions.labels import is_non_empty
from rulesieve.operators.distribution import BloomFilter, LookupSize, lookup_join
from rulesieve.sources.tables import RESULT_COLUMNS
from rulesieve.storage import materialize

LOOK_BACK_DAYS = 220


def members(cohort_list: DataFrame) -> DataFrame:
    """Return the valid rows of a cohort list: ``pt``, a non-empty ``mobile_id``, and ``back_date`` parsed as a date."""
    parsed = cohort_list.select(
        "pt", "mobile_id", valid_day("back_date").alias("back_date")
    )
    return parsed.filter(is_non_empty("mobile_id") & col("back_date").isNotNull())


class _Extent(NamedTuple):
    earliest: str | None
    latest: str | None
    size: LookupSize


@dataclass(frozen=True)
class Cohort:
    """The members of one or more cohorts and the length of their look-back window in days."""

    members: DataFrame
    days: int = LOOK_BACK_DAYS
    is_fixed: bool = False

    @classmethod
    def of(
        cls,
        cohort_list: DataFrame,
        name_pattern: str | None = None,
        days: int = LOOK_BACK_DAYS,
    ) -> Cohort:
        """Build a cohort from a cohort list, optionally keeping only rows whose ``pt`` contains a regex match."""
        if days < 1:
            raise ValueError("a look-back needs at least one day")
        return cls(
            members(
                cohort_list
                if name_pattern is None
                else cohort_list.filter(col("pt").rlike(name_pattern))
            ),
            days,
        )

    def fixed(self) -> Cohort:
        """Return a materialized snapshot for repeated use, so that derived data is computed only once."""
        return Cohort(materialize(self.members), self.days, is_fixed=True)

    @cached_property
    def wanted_months(self) -> DataFrame:
        """The distinct combinations of ``pt``, ``mobile_id`` and look-back ``month``."""
        member_months = (
            self.look_back_months().select("pt", "mobile_id", "month").distinct()
        )
        return materialize(member_months) if self.is_fixed else member_months

    @cached_property
    def _phone_filter(self) -> BloomFilter:
        bloom_filter = BloomFilter.of(self.members, "mobile_id", self._extent.size)
        return bloom_filter.materialized() if self.is_fixed else bloom_filter

    @cached_property
    def _extent(self) -> _Extent:
        date_bounds = (
            agg_func("back_date").cast("string") for agg_func in (F.min, F.max)
        )
        earliest, latest, *size = self.members.agg(
            *date_bounds, *LookupSize.aggregates(self.members)
        ).first()
        return _Extent(earliest, latest, LookupSize(*size))

    @property
    def is_empty(self) -> bool:
        return self._extent.earliest is None

    @property
    def first_whole_month(self) -> Column:
        """The first month that starts within a member's look-back window."""
        return month_number(date_sub("back_date", self.days)) + 1

    def within_span(self) -> Column:
        """Return a partition-pruning predicate that limits ``the_date`` to the cohort's overall look-back range.

        The string comparisons also accept unpadded dates and can be pushed down to the metastore.
        """
        if self.is_empty:
            return lit(False)
        start_date = date.fromordinal(
            max(
                date.fromisoformat(self._extent.earliest).toordinal() - self.days + 1, 1
            )
        )
        end_date = date.fromisoformat(self._extent.latest)
        partition_col = col("the_date")
        within_upper_bound = partition_col < f"{end_date.isoformat()[:7]}."
        for month in range(1, min(end_date.month, 9) + 1):
            within_upper_bound |= partition_col.startswith(
                f"{end_date.year:04}-{month}-"
            )
        start_lit, end_lit = (
            lit(day.isoformat()).cast("date") for day in (start_date, end_date)
        )
        in_span = valid_day("the_date").between(start_lit, last_day(end_lit))
        return (
            (partition_col >= start_date.isoformat()[:7]) & within_upper_bound & in_span
        )

    def touched_months(self) -> DataFrame:
        """Return one row per member and ``month`` that overlaps its look-back window."""
        first_month = month_number(date_sub("back_date", self.days - 1))
        return self.members.withColumn(
            "month", explode(sequence(first_month, month_number("back_date")))
        )

    def look_back_months(self) -> DataFrame:
        """Return one row per member and ``month`` that starts within its look-back. These are delivered in full."""
        return self.touched_months().filter(col("month") >= self.first_whole_month)

    def history(self, hits: DataFrame) -> DataFrame:
        """Filter to hits with a phone ID in the cohort's date range, and add ``day`` and ``month`` columns."""
        candidates = hits.filter(self.within_span() & is_non_empty("mobile_id"))
        return candidates.withColumn("day", valid_day("the_date")).withColumn(
            "month", month_number("day")
        )

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Drop most non-member rows with a Bloom filter. ``df`` is not shuffled, so use this before costlier steps."""
        return self._phone_filter.apply(df)

    def join_months(
        self, history: DataFrame, month_lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on phone and month to ``month_lookup``, which must have no more rows than :meth:`touched_months`."""
        size = self._extent.size
        max_months = self.days // 28 + 2
        return lookup_join(
            history,
            month_lookup,
            ["mobile_id", "month"],
            how,
            LookupSize(size.bytes * max_months, size.keys),
        )


def extract(hits: DataFrame, cohort: Cohort, delivery: str) -> DataFrame:
    """Return each hit matching a member's phone and look-back month once, with ``file_no`` set to ``delivery``."""
    member_months = cohort.look_back_months().select("mobile_id", "month").distinct()
    matched_hits = cohort.join_months(cohort.history(hits), member_months, "left_semi")
    return matched_hits.withColumn("file_no", lit(delivery)).select(*RESULT_COLUMNS)


def extract_all_cohorts(hits: DataFrame, cohort: Cohort) -> DataFrame:
    """Extract all cohorts in one pass over the hits, with ``file_no`` set to each cohort's ``pt``."""
    matched_hits = cohort.join_months(cohort.history(hits), cohort.wanted_months)
    return matched_hits.withColumn("file_no", col("pt")).select(*RESULT_COLUMNS)


def extract_point_in_time(hits: DataFrame, cohort: Cohort) -> DataFrame:
    """Return each hit within an exact look-back window, with the earliest ``back_date`` whose window contains it.

    Each phone and month needs only the look-back dates in that month and the first one after it, so the
    collected array has at most 32 elements.
    """
    in_month = month_number("back_date") == col("month")
    back_dates = array_append(
        collect_set(when(in_month, col("back_date"))),
        F.min(when(~in_month, col("back_date"))),
    )
    month_lookup = (
        cohort.touched_months()
        .groupBy("mobile_id", "month")
        .agg(back_dates.alias("back_dates"))
    )
    next_back_date = array_min(
        F.filter("back_dates", lambda back_date: back_date >= col("day"))
    )
    return (
        cohort.join_months(cohort.history(hits), month_lookup)
        .withColumn("back_date", next_back_date)
        .withColumn("age_days", datediff("back_date", "day"))
        .filter(col("age_days") < cohort.days)
        .select(
            "mobile_id",
            "back_date",
            "age_days",
            "time_slot",
            "date_slot",
            "rule_hit",
            "the_date",
        )
    )


def spanned_months(cohort: Cohort, *group_cols: str) -> DataFrame:
    """Return every ``month`` from the start of the earliest look-back to the latest ``back_date``, per group.

    ``stepped`` is true if repeatedly adding one calendar month to the start date reaches that month without
    passing the end date. The day of the month is clamped to the shortest month encountered and never
    increases again, so only the last month can be missed.
    """
    date_ranges = cohort.members.groupBy(*group_cols).agg(
        date_sub(F.min("back_date"), cohort.days).alias("start"),
        F.max("back_date").alias("end"),
    )
    months = sequence(month_number("start"), month_number("end"))
    min_month_days = array_min(
        transform(months, lambda month: F.day(last_day(month_start(month))))
    )
    reaches_last = least(F.day("start"), min_month_days) <= F.day("end")
    month_rows = date_ranges.select(
        *group_cols,
        "end",
        reaches_last.alias("reaches_last"),
        explode(months).alias("month"),
    )
    return month_rows.select(
        *group_cols,
        "month",
        format_month(month_start(col("month"))).alias("year_month"),
        (col("reaches_last") | (col("month") < month_number("end"))).alias("stepped"),
    )


def match_deliveries_to_cohorts(
    deliveries: DataFrame, cohort_list: DataFrame
) -> DataFrame:
    """Return the (``file_no``, ``pt``) pairs where the delivery name is a literal substring of the cohort name.

    Names are short, so exploding them into substrings allows an equi-join instead of a cross join.
    """
    name_length = length("pt")
    substrings = (
        cohort_list.select("pt")
        .distinct()
        .withColumn("skipped", explode(sequence(lit(0), name_length)))
        .withColumn("taken", explode(sequence(lit(0), name_length - col("skipped"))))
        .select(substr("pt", col("skipped") + 1, "taken").alias("file_no"), "pt")
    )
    return substrings.join(
        deliveries.select("file_no").distinct(), "file_no", "left_semi"
    ).distinct()
