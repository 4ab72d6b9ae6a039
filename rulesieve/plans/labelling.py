"""Jobs that label selected source messages and write the hits to a partitioned result table."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from rulesieve.functions.calendar import valid_day
from rulesieve.functions.literals import create_literal_df
from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.operators.labelling import build_hit_rows, build_hit_rows_with_text
from rulesieve.operators.reconciliation import find_changed_partitions
from rulesieve.operators.rules import RuleSet
from rulesieve.operators.source_health import find_pending_partitions
from rulesieve.sinks.catalog import quote_table_name, replace_table
from rulesieve.sinks.partitioned import (
    PartitionedTable,
    WriteStats,
    iter_partition_batches,
    count_partition_rows,
)
from rulesieve.sources import selections
from rulesieve.sources.selections import Partition
from rulesieve.sources.tables import LOG_COLUMNS, PARTITION_COLUMNS, read_catalog_table
from rulesieve.storage import materialize, release_materialized

log = logging.getLogger(__name__)

TEST_ROWS_PER_FILE = 1_000_000
MAX_TEST_FILES = 1_000

_PENDING_SCHEMA = "the_date string, file_no string, source_rows bigint, hit_rows bigint, target_rows bigint"


@dataclass(frozen=True)
class RunReport:
    """Run metrics: rows selected, selected rows without a valid date, and partitions and hit rows written."""

    selected_rows: int
    undated_rows: int
    written_partitions: int
    written_rows: int


def report_selection(selected: DataFrame) -> tuple[int, int]:
    """Log and return the counts of selected rows and of rows without a valid date. Only ``the_date`` is read."""
    undated_count = when(valid_day("the_date").isNull(), col("count"))
    totals = (
        selected.groupBy("the_date")
        .count()
        .agg(F.sum("count"), F.sum(undated_count))
        .first()
    )
    selected_rows, undated_rows = (total or 0 for total in totals)
    level = logging.WARNING if undated_rows else logging.INFO
    log.log(
        level,
        "%d of %d selected rows have no valid the_date and are not labelled",
        undated_rows,
        selected_rows,
    )
    return selected_rows, undated_rows


def label_partitions(
    source: DataFrame,
    selection: Column,
    rules: RuleSet,
    target: PartitionedTable,
    replace_scope: bool = False,
    any_number: bool = False,
) -> RunReport:
    """Label the selected messages and overwrite the target partitions that have hits.

    Selected partitions without hits keep their existing rows unless ``replace_scope`` is set. A run exceeding the
    target's ``max_partitions`` is rejected as a likely mistake unless ``replace_scope`` or ``any_number`` is set.
    """
    selected = source.filter(selection)
    counts = report_selection(selected)
    hits = build_hit_rows(ensure_parallelism(selected), rules)
    write_stats = (
        target.replace_where(selection, hits)
        if replace_scope
        else target.overwrite_partitions(hits, any_number)
    )
    log.info(
        "wrote %d rows to %d partitions of %s",
        write_stats.rows,
        write_stats.partitions,
        target.name,
    )
    return RunReport(*counts, *write_stats)


def label_to_test_table(
    source: DataFrame,
    rules: RuleSet,
    test_table: str,
    rows_per_file: int = TEST_ROWS_PER_FILE,
) -> RunReport:
    """Label the entire source and overwrite ``test_table`` with the hits, including their message text.

    The hits are counted first, then distributed evenly across as many files as needed, up to ``MAX_TEST_FILES``.
    """
    counts = report_selection(source)
    hits = build_hit_rows_with_text(ensure_parallelism(source), rules).persist()
    try:
        write_stats = WriteStats(
            *count_partition_rows(hits)
            .agg(count("*"), zeroifnull(F.sum("row_count")))
            .first()
        )
        replace_table(
            hits,
            test_table,
            files=min(
                max(math.ceil(write_stats.rows / rows_per_file), 1), MAX_TEST_FILES
            ),
        )
    finally:
        hits.unpersist()
    return RunReport(*counts, *write_stats)


def label_pending(
    source: DataFrame, log_table: str, rules: RuleSet, target: PartitionedTable
) -> DataFrame:
    """Label the partitions that have landed since they last finished, and log them as finished.

    Returns the source, hit and target row counts per partition. Each partition is logged after its rows are written,
    but timestamped with the log read time, so a partition that lands again during the run stays pending.
    """
    spark = source.sparkSession
    read_at = time.time_ns() // 1000
    pending = materialize(
        find_pending_partitions(read_catalog_table(spark, log_table, LOG_COLUMNS))
    )
    join_keys = list(PARTITION_COLUMNS)
    report = create_literal_df(spark, [], _PENDING_SCHEMA)
    for batch in iter_partition_batches(
        pending.withColumn("landed_at", unix_micros("landed_at")), target.max_partitions
    ):
        partition_filter = selections.partitions(batch)
        selected = source.filter(partition_filter)
        report_selection(selected)
        hits = materialize(build_hit_rows(ensure_parallelism(selected), rules))
        target.overwrite_partitions(hits)
        _log_finished(
            spark,
            log_table,
            {
                partition: max(read_at, landed_at)
                for partition, landed_at in batch.items()
            },
        )
        batch_counts = pending.filter(partition_filter).select(*join_keys)
        for count_column, df in zip(
            report.columns[2:],
            (selected, hits, target.read(partition_filter)),
            strict=True,
        ):
            batch_counts = batch_counts.join(
                count_partition_rows(df, count_column), join_keys, "left"
            )
        report = report.unionByName(materialize(batch_counts.fillna(0)))
        release_materialized(hits)
    return report


def roll_out_rules(
    source: DataFrame, rules: RuleSet, target: PartitionedTable
) -> DataFrame:
    """Recompute the entire target with new rules, overwrite only the changed partitions, and return those partitions."""
    new_hits = materialize(build_hit_rows(ensure_parallelism(source), rules))
    changed_partitions = materialize(find_changed_partitions(target.read(), new_hits))
    for batch in iter_partition_batches(
        changed_partitions.select(*PARTITION_COLUMNS), target.max_partitions
    ):
        partition_filter = selections.partitions(batch)
        target.replace_where(partition_filter, new_hits.filter(partition_filter))
    release_materialized(new_hits)
    return changed_partitions


def _log_finished(
    spark: SparkSession, log_table: str, finished_at: Mapping[Partition, int]
) -> None:
    batch_log = spark.table(quote_table_name(log_table))
    last_id = batch_log.agg(F.max("log_id")).first()[0] or 0
    rows = (
        (log_id, *partition, ts)
        for log_id, (partition, ts) in enumerate(finished_at.items(), last_id + 1)
    )
    entries = create_literal_df(
        spark, rows, "log_id bigint, the_date string, file_no string, logged_at bigint"
    )
    entries = entries.withColumns(
        {"stage": lit("finished"), "logged_at": timestamp_micros("logged_at")}
    )
    entries.select(*batch_log.columns).coalesce(1).write.insertInto(
        quote_table_name(log_table)
    )
