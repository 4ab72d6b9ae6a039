"""Deployment, profiling and compaction of result tables."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    expr,
    lit,
    row_number,
    zeroifnull,
)

from rulesieve.functions.literals import create_literal_df
from rulesieve.sinks.catalog import (
    drop_table,
    quote_table_name,
    replace_table,
    staging_table_name,
)
from rulesieve.sinks.partitioned import (
    PartitionedTable,
    iter_partition_batches,
    count_partition_rows,
    get_or_create_result_table,
    build_result_table_ddl,
)
from rulesieve.sources import selections
from rulesieve.sources.config import Config
from rulesieve.sources.selections import Partition
from rulesieve.sources.tables import PARTITION_COLUMNS
from rulesieve.storage import materialize, write_text

log = logging.getLogger(__name__)


def deploy_result_table(
    spark: SparkSession, config: Config, ddl_path: str | None = None
) -> PartitionedTable:
    """Create the configured target table if it does not exist, and optionally export its DDL to ``ddl_path``."""
    name = config.require("target_table")
    if ddl_path:
        write_text(spark, ddl_path, build_result_table_ddl(name) + ";\n")
    return get_or_create_result_table(spark, name)


def profile_table(table: PartitionedTable) -> DataFrame:
    """Return the data type, non-null count and distinct count of each column in the table's catalog schema."""
    columns = table.spark.catalog.listColumns(quote_table_name(table.name))
    metadata = create_literal_df(
        table.spark,
        (
            (position, column.name, column.dataType, column.isPartition)
            for position, column in enumerate(columns, 1)
        ),
        "column_no int, column_name string, data_type string, is_partition boolean",
    )
    unpivoted = table.read().unpivot([], None, "column_name", "value")
    counts = unpivoted.groupBy("column_name").agg(
        F.count("value").alias("filled_rows"),
        count_distinct("value").alias("distinct_values"),
    )
    return (
        metadata.join(counts, "column_name", "left")
        .select(*metadata.columns, *counts.columns[1:])
        .fillna(0)
    )


def get_file_layout(table: PartitionedTable) -> DataFrame:
    """Return each partition's ``row_count``, ``file_count`` and ``largest_file`` (measured in rows)."""
    file_row_counts = (
        table.read().groupBy(*PARTITION_COLUMNS, "_metadata.file_name").count()
    )
    return file_row_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.max("count").alias("largest_file"),
    )


def compact(table: PartitionedTable) -> DataFrame:
    """Compact partitions into the fewest files of at most ``rows_per_file`` rows, and return those rewritten.

    Rows are first copied to a staging table, which is dropped once they have been written back.
    If a run is interrupted while swapping files, the next run restores the missing rows from staging.
    """
    recover_compaction(table)
    min_files = ceil(col("row_count") / table.rows_per_file)
    to_compact = get_file_layout(table).filter(
        (col("file_count") > min_files) | (col("largest_file") > table.rows_per_file)
    )
    row_counts = materialize(to_compact.select(*PARTITION_COLUMNS, "row_count"))
    for batch in iter_partition_batches(row_counts, table.max_partitions):
        _overwrite_from_staging(
            replace_table(
                table.read(selections.partitions(batch)), table.compaction_copy
            ),
            batch,
            table,
        )
    drop_table(table.spark, table.compaction_copy)
    return row_counts.drop("row_count")


def recover_compaction(table: PartitionedTable) -> None:
    """Restore any partitions left incomplete by an interrupted compaction, and drop its staging tables."""
    if table.spark.catalog.tableExists(quote_table_name(table.compaction_copy)):
        log.warning("finishing an interrupted compaction of %s", table.name)
        staged = table.spark.table(quote_table_name(table.compaction_copy))
        target_counts = count_partition_rows(table.read(), "stored")
        joined_counts = count_partition_rows(staged).join(
            target_counts, list(PARTITION_COLUMNS), "left"
        )
        incomplete_partitions = joined_counts.filter(
            col("row_count") > zeroifnull("stored")
        ).drop("stored")
        for batch in iter_partition_batches(
            incomplete_partitions, table.max_partitions
        ):
            _overwrite_from_staging(staged, batch, table)
    for staging_table in (
        table.compaction_copy,
        staging_table_name(table.compaction_copy),
    ):
        drop_table(table.spark, staging_table)


def _overwrite_from_staging(
    staged: DataFrame, row_counts: Mapping[Partition, int], table: PartitionedTable
) -> None:
    file_counts = {
        partition: math.ceil(rows / table.rows_per_file)
        for partition, rows in row_counts.items()
    }
    single_file_rows = staged.filter(
        selections.partitions(
            partition for partition, count in file_counts.items() if count == 1
        )
    )
    multi_file_rows = staged.filter(
        selections.partitions(
            partition for partition, count in file_counts.items() if count > 1
        )
    )
    with_writer_ids = single_file_rows.withColumn("writer", lit(0)).unionByName(
        _assign_writer_ids(multi_file_rows, table.rows_per_file)
    )
    table.insert(
        table.by_writer(
            with_writer_ids, sum(file_counts.values()), sum(row_counts.values())
        ),
        overwrite=True,
    )


def _assign_writer_ids(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Add a ``writer`` ID so that every writer in a partition except the last gets exactly ``rows_per_file`` rows.

    Rows are numbered within each input split and offset by the row counts of the preceding splits,
    so a large partition is never processed by a single task.
    """
    split_keys = [*PARTITION_COLUMNS, "file_path", "file_block_start"]
    with_splits = df.select("*", "_metadata.file_path", "_metadata.file_block_start")
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*PARTITION_COLUMNS).orderBy(*split_keys)
    )
    offsets = (
        with_splits.groupBy(*split_keys)
        .count()
        .select(*split_keys, (cumulative_count - col("count")).alias("offset"))
    )
    numbered = with_splits.withColumn(
        "within",
        row_number().over(Window.partitionBy(*split_keys).orderBy(*df.columns)),
    )
    writer_id = expr(f"(offset + within - 1) DIV {rows_per_file}")
    return numbered.join(offsets, split_keys).select(
        *df.columns, writer_id.alias("writer")
    )
