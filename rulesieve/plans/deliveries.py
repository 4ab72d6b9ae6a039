"""Customer delivery jobs. A delivery is all rows of the customer table with the same ``file_no``, across dates."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, lit

from rulesieve.functions.calendar import month_start, format_month, valid_day
from rulesieve.functions.literals import literal_array, create_literal_df
from rulesieve.operators.cohorts import (
    Cohort,
    match_deliveries_to_cohorts,
    extract,
    extract_all_cohorts,
    spanned_months,
)
from rulesieve.operators.rules import RuleSet
from rulesieve.plans.labelling import label_partitions
from rulesieve.sinks.catalog import quote_table_name
from rulesieve.sinks.partitioned import PartitionedTable
from rulesieve.sources import selections
from rulesieve.storage import materialize

log = logging.getLogger(__name__)


def deliver(
    master: DataFrame,
    cohort: Cohort,
    name: str,
    target: PartitionedTable,
    dates: Column | None = None,
) -> None:
    """Overwrite delivery ``name`` with the cohort's look-back rows. An empty cohort leaves the target unchanged.

    Pass a ``dates`` filter to refresh only relabelled dates; other dates are neither read nor written.
    """
    if cohort.is_empty:
        log.warning("no member matches %s; %s is unchanged", name, target.name)
        return
    dates = selections.select_all() if dates is None else dates
    write_stats = target.replace_where(
        selections.upload(name) & dates, extract(master.filter(dates), cohort, name)
    )
    log.info(
        "delivered %d rows on %d dates as %s",
        write_stats.rows,
        write_stats.partitions,
        name,
    )


def deliver_stepped(
    master: DataFrame,
    cohort: Cohort,
    name: str,
    target: PartitionedTable,
    dates: Column | None = None,
) -> list[str]:
    """Deliver only the months reached by stepping through the cohort's date range, and return them.

    This reproduces month-by-month deliveries, which can omit the last month.
    The months of each delivery's latest run are stored in the ``<target>_months`` table.
    """
    months = _collect_distinct_months(spanned_months(cohort).filter("stepped"))
    log.info("months of %s: %s", name, ", ".join(months))
    deliver(master.filter(_is_in_months(months)), cohort, name, target, dates)
    months_df = create_literal_df(
        target.spark,
        ((month, name) for month in months),
        "year_month string, file_no string",
    )
    months_table = quote_table_name(f"{target.name}_months")
    target.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {months_table} (year_month string, file_no string) "
        "USING ORC OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (file_no)"
    )
    months_df.coalesce(1).write.insertInto(months_table, overwrite=True)
    return months


def deliver_all_cohorts(
    master: DataFrame, cohort: Cohort, target: PartitionedTable
) -> None:
    """Overwrite the delivery of every non-empty cohort in a single scan of the master table."""
    existing_partitions = target.partitions().join(
        cohort.members.select(col("pt").alias("file_no")).distinct(), "file_no"
    )
    write_stats = target.replace_listed(
        existing_partitions, extract_all_cohorts(master, cohort)
    )
    log.info(
        "delivered %d rows in %d partitions", write_stats.rows, write_stats.partitions
    )


def label_and_deliver(
    source: DataFrame,
    rules: RuleSet,
    cohort: Cohort,
    name: str,
    master: PartitionedTable,
    target: PartitionedTable,
) -> None:
    """Label all messages in the cohort's look-back months into the master table, then deliver from it."""
    label_partitions(
        source,
        _is_in_months(_collect_distinct_months(cohort.look_back_months())),
        rules,
        master,
        any_number=True,
    )
    deliver(master.read(cohort.within_span()), cohort, name, target)


def drop_orphaned_deliveries(cohorts: DataFrame, target: PartitionedTable) -> DataFrame:
    """Drop deliveries whose name is not part of any cohort name, and return each delivery's before/after counts."""
    partitions = materialize(target.partitions())
    matched = (
        match_deliveries_to_cohorts(partitions, cohorts)
        .select("file_no", lit(False).alias("withdrawn"))
        .distinct()
    )
    partition_status = partitions.join(matched, "file_no", "left").fillna(
        {"withdrawn": True}
    )
    row_counts = target.read().groupBy("the_date", "file_no").count()
    counts_before = materialize(
        partition_status.join(row_counts, ["the_date", "file_no"], "left")
    )
    target.drop_partitions(counts_before.filter("withdrawn"))

    counts_after = target.read().groupBy("file_no").agg(count("*").alias("rows_after"))
    return (
        counts_before.dropna(subset="count")
        .groupBy("file_no", "withdrawn")
        .agg(count("*").alias("dates_before"), F.sum("count").alias("rows_before"))
        .join(counts_after, "file_no", "left")
        .fillna({"rows_after": 0})
    )


def _collect_distinct_months(df: DataFrame) -> list[str]:
    """Return the distinct ``month`` values as ``yyyy-MM``. Months are low-cardinality, so collecting is safe."""
    months = (
        df.select("month").distinct().select(format_month(month_start(col("month"))))
    )
    return sorted(month for (month,) in months.collect())


def _is_in_months(months: list[str]) -> Column:
    return array_contains(literal_array(months), format_month(valid_day("the_date")))
