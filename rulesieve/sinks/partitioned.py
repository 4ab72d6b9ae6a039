"""ORC tables partitioned by ``the_date`` and ``file_no``."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    replace,
    str_to_map,
    url_decode,
    xxhash64,
)

from rulesieve import storage
from rulesieve.functions.literals import create_literal_df
from rulesieve.operators.bounds import LimitExceeded
from rulesieve.operators.distribution import lookup_join, salt, count_input_splits
from rulesieve.session import session_settings
from rulesieve.sinks.catalog import (
    PARTITIONS_PER_STATEMENT,
    quote_table_name,
    quote_string_literal,
)
from rulesieve.sources import selections
from rulesieve.sources.selections import Partition
from rulesieve.sources.tables import PARTITION_COLUMNS

ROWS_PER_FILE = 16_000_000
MAX_PARTITIONS_PER_WRITE = 10_000

RESULT_TABLE_COMMENT = "One row per message on which at least one rule fired"
RESULT_COLUMN_COMMENTS = {
    "mobile_id": "Hashed id of the receiving phone",
    "time_slot": "Quarter of the day of receipt, t1 to t4",
    "date_slot": "1 if received on a weekend, else 0",
    "rule_hit": "Labels of the rules that fired, separated by commas",
    "the_date": "Day of receipt",
    "file_no": "Load batch, or the name of a delivery",
}

# The partition name that Spark and Hive use for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DYNAMIC_OVERWRITE = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}
_MIN_LISTING_TASKS = 16
# Maximum fraction of a run's rows written by one task, unless splitting further would produce small files.
_MAX_SHARE_PER_WRITER = 1 / 8
_MIN_ROWS_TO_SPLIT = 250_000


class WriteStats(NamedTuple):
    partitions: int = 0
    rows: int = 0


def iter_partition_batches(
    partitions_df: DataFrame, batch_size: int = MAX_PARTITIONS_PER_WRITE
) -> Iterator[dict[Partition, Any]]:
    """Yield sorted partition-to-value mappings of up to ``batch_size`` entries, for any number of partitions.

    ``partitions_df`` has ``the_date``, ``file_no`` and at most one value column. It is snapshotted before
    the first batch, so the caller may modify its source while iterating.
    """
    rows = partitions_df.take(batch_size + 1)
    if len(rows) > batch_size:
        rows = (
            storage.materialize(partitions_df)
            .orderBy(*PARTITION_COLUMNS)
            .toLocalIterator()
        )
    for batch in batched(rows, batch_size):
        values = {Partition(row[0] or "", row[1] or ""): row[-1] for row in batch}
        yield {partition: values[partition] for partition in sorted(values)}


def count_partition_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias(name))


def get_distinct_partitions(df: DataFrame) -> DataFrame:
    """Return the distinct partitions of stored data, using a metadata-only query if it is partitioned by directory."""
    with session_settings(
        df.sparkSession, {"spark.sql.optimizer.metadataOnly": "true"}
    ):
        return storage.materialize(df.select(*PARTITION_COLUMNS).distinct())


def fill_null_partition_values(df: DataFrame) -> DataFrame:
    """Restore empty-string partition values, which Spark reads back as null."""
    return df.withColumns(
        {column: coalesce(column, lit("")) for column in PARTITION_COLUMNS}
    )


def build_table_ddl(
    name: str, column_comments: Mapping[str, str], table_comment: str
) -> str:
    """The SQL that creates a partitioned table of text columns unless it exists."""
    columns = ",\n".join(
        f"  {column} STRING COMMENT {quote_string_literal(text)}"
        for column, text in column_comments.items()
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(name)} (\n{columns}\n)\n"
        "USING ORC\n"
        "OPTIONS (partitionOverwriteMode 'dynamic')\n"
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})\n"
        f"COMMENT {quote_string_literal(table_comment)}"
    )


def build_result_table_ddl(name: str) -> str:
    return build_table_ddl(name, RESULT_COLUMN_COMMENTS, RESULT_TABLE_COMMENT)


def get_or_create_result_table(
    spark: SparkSession, name: str, **limits: int
) -> PartitionedTable:
    """Return the named result table, creating it if it does not exist."""
    spark.sql(build_result_table_ddl(name))
    return PartitionedTable(spark, name, **limits)


@dataclass(frozen=True)
class PartitionedTable:
    """A managed catalog table that jobs update at partition level.

    One statement writes at most ``max_partitions`` partitions; larger writes are batched. ``erasing`` is set only by
    the phone erasure job: it allows writes while the erasure staging table exists, and drops partitions with ``PURGE``.
    """

    spark: SparkSession
    name: str
    rows_per_file: int = ROWS_PER_FILE
    max_partitions: int = MAX_PARTITIONS_PER_WRITE
    erasing: bool = False

    @property
    def columns(self) -> list[str]:
        return self.spark.table(quote_table_name(self.name)).columns

    @property
    def compaction_copy(self) -> str:
        """The name of the staging table for rows being compacted. While it exists, no other job may write."""
        return f"{self.name}_compacting"

    @property
    def erasure_copy(self) -> str:
        """The name of the staging table for rows retained by an erasure. While it exists, no other job may write."""
        return f"{self.name}_erasing"

    @property
    def folder(self) -> str:
        metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {quote_table_name(self.name)}"
        ).collect()
        return next(
            value for name, value, _ in reversed(metadata) if name == "Location"
        )

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read all partitions, or only those matching ``partition_filter``.

        Whatever the filter expression, a simple range on the stored ``the_date`` is pushed down for metastore pruning.
        Files are listed eagerly with one task per core, instead of Spark's default of one task per partition.
        """
        table_df = self.spark.table(quote_table_name(self.name))
        if partition_filter is None:
            df = fill_null_partition_values(table_df)
        else:
            min_date, max_date = (
                self.partitions()
                .filter(partition_filter)
                .agg(F.min("the_date"), F.max("the_date"))
                .first()
            )
            pruned_df = (
                table_df.filter(col("the_date").between(min_date, max_date))
                if min_date
                else table_df
            )
            df = fill_null_partition_values(pruned_df).filter(partition_filter)
        num_tasks = max(_MIN_LISTING_TASKS, self.spark.sparkContext.defaultParallelism)
        with session_settings(
            self.spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                    num_tasks
                )
            },
        ):
            count_input_splits(df)
        return df

    def read_listed(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions listed in ``partitions_df``, which may be arbitrarily large."""
        keys_df = partitions_df.select(*PARTITION_COLUMNS)
        collected_keys = keys_df.take(self.max_partitions + 1)
        if len(collected_keys) <= self.max_partitions:
            return self.read(selections.partitions(collected_keys))
        date_filter = selections.days(
            day for (day,) in keys_df.select("the_date").distinct().collect()
        )
        return lookup_join(
            self.read(date_filter), keys_df, PARTITION_COLUMNS, "left_semi"
        ).select(*self.columns)

    def partitions(self) -> DataFrame:
        """Return ``the_date`` and ``file_no`` for every partition in the catalog, without reading any data."""
        paths_df = self.spark.sql(f"SHOW PARTITIONS {quote_table_name(self.name)}")
        escaped_values = str_to_map(
            replace("partition", lit("+"), lit("%2B")), lit("/"), lit("=")
        )
        partitions_df = paths_df.select(
            *(
                url_decode(escaped_values[column]).alias(column)
                for column in PARTITION_COLUMNS
            )
        )
        return partitions_df.replace(_HIVE_DEFAULT_PARTITION, "")

    def append(self, df: DataFrame) -> WriteStats:
        """Append a materialized DataFrame. It is read once to size the output files and again to write them."""
        return self._write(df, overwrite=False)

    def append_once(self, df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Append a materialized micro-batch exactly once, even across retries and restarts.

        Files are staged in a hidden directory and then moved to their partitions one at a time. A retry moves
        any remaining files, and the next micro-batch removes the empty directory. The target remains a regular
        table that any job may write to or compact.
        """
        self._refuse_unless_writable()
        table_dir = self.folder
        clustered_df = df.select(*self.columns).hint("rebalance", *PARTITION_COLUMNS)
        previous_staging_dir, staging_dir = (
            f"{table_dir}/_increments/{stream_id}/{i}" for i in (batch_id - 1, batch_id)
        )
        writer = clustered_df.write.option(
            "maxRecordsPerFile", self.rows_per_file
        ).partitionBy(*PARTITION_COLUMNS)
        storage.delete_created_folder(self.spark, previous_staging_dir)
        storage.write_once(self.spark, staging_dir, writer.orc)
        for files in batched(
            storage.list_data_files(self.spark, staging_dir, len(PARTITION_COLUMNS)),
            PARTITIONS_PER_STATEMENT,
        ):
            clauses = " ".join(
                {_partition_clause(_parse_partition_path(file)) for file in files}
            )
            self.spark.sql(
                f"ALTER TABLE {quote_table_name(self.name)} ADD IF NOT EXISTS {clauses}"
            )
            for file in files:
                storage.move(self.spark, f"{staging_dir}/{file}", f"{table_dir}/{file}")
        self.spark.catalog.refreshTable(quote_table_name(self.name))

    def overwrite_partitions(
        self, df: DataFrame, any_number: bool = False
    ) -> WriteStats:
        """Overwrite the partitions present in ``df`` and leave all others untouched.

        Unless ``any_number`` is set, exceeding ``max_partitions`` raises LimitExceeded and changes nothing.
        ``df`` is computed once and in full before writing, and each statement commits its files only when
        all are complete, so a job that fails to compute its rows leaves no partial output.
        """
        with self._cached(df) as cached_df:
            return self._write(cached_df, overwrite=True, any_number=any_number)

    def replace_where(self, partition_filter: Column, df: DataFrame) -> WriteStats:
        """Replace the partitions matching ``partition_filter`` with ``df``, whose rows must all satisfy the filter."""
        return self.replace_listed(self.partitions().filter(partition_filter), df)

    def replace_listed(self, partitions_df: DataFrame, df: DataFrame) -> WriteStats:
        """Overwrite the partitions present in ``df``, and drop those in ``partitions_df`` that receive no rows.

        Stale partitions are dropped last, so an interruption never leaves the target range empty
        and a rerun completes the replacement.
        """
        with self._cached(df) as cached_df:
            stats = self._write(cached_df, overwrite=True)
            written_partitions_df = count_partition_rows(
                fill_null_partition_values(cached_df)
            )
            self.drop_partitions(
                partitions_df.join(
                    written_partitions_df, list(PARTITION_COLUMNS), "left_anti"
                )
            )
        return stats

    def drop_partitions(self, partitions_df: DataFrame) -> None:
        """Drop the listed partitions by full partition spec, because some catalogs silently ignore a partial spec."""
        self._refuse_unless_writable()
        for batch in iter_partition_batches(partitions_df.select(*PARTITION_COLUMNS)):
            for statement_batch in batched(batch, PARTITIONS_PER_STATEMENT):
                clauses = (
                    ", ".join(map(_partition_clause, statement_batch))
                    + " PURGE" * self.erasing
                )
                self.spark.sql(
                    f"ALTER TABLE {quote_table_name(self.name)} DROP IF EXISTS {clauses}"
                )

    def refuse_too_many(self, num_partitions: int) -> None:
        if num_partitions > self.max_partitions:
            raise LimitExceeded(f"more than {self.max_partitions:,} partitions")

    def insert(self, df: DataFrame, overwrite: bool) -> None:
        """Write ``df`` without repartitioning: each task writes one file per table partition that it holds."""
        settings = {
            **_DYNAMIC_OVERWRITE,
            "hive.exec.max.dynamic.partitions": str(self.max_partitions),
            "spark.sql.files.maxRecordsPerFile": str(self.rows_per_file),
        }
        with session_settings(df.sparkSession, settings):
            df.select(*self.columns).write.insertInto(
                quote_table_name(self.name), overwrite=overwrite
            )

    def by_writer(self, df: DataFrame, num_files: int, row_count: int) -> DataFrame:
        """Repartition by table partition and ``writer`` ID, spreading each partition's writers across tasks.

        The task count is high enough that full-size files rarely share a task and many small files still use every core.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            min(num_files, num_cores), 2 * math.ceil(row_count / self.rows_per_file)
        )
        first_task = pmod(xxhash64(*PARTITION_COLUMNS), lit(num_tasks))
        return df.repartitionById(
            num_tasks, ((first_task + col("writer")) % num_tasks).cast("int")
        )

    @contextmanager
    def _cached(self, df: DataFrame) -> Iterator[DataFrame]:
        cached_df = df.select(*self.columns).persist()
        try:
            yield cached_df
        finally:
            cached_df.unpersist()

    def _write(
        self, df: DataFrame, overwrite: bool, any_number: bool = True
    ) -> WriteStats:
        self._refuse_unless_writable()
        df = fill_null_partition_values(df)
        stats = WriteStats()
        for row_counts in iter_partition_batches(
            count_partition_rows(df), self.max_partitions
        ):
            is_single_batch = (
                not stats.partitions and len(row_counts) < self.max_partitions
            )
            if not (is_single_batch or any_number):
                self.refuse_too_many(count_partition_rows(df).count())
            batch_df = (
                df if is_single_batch else df.filter(selections.partitions(row_counts))
            )
            self.insert(self._arranged(batch_df, row_counts), overwrite)
            stats = WriteStats(
                stats.partitions + len(row_counts),
                stats.rows + sum(row_counts.values()),
            )
        return stats

    def _refuse_unless_writable(self) -> None:
        blocking_tables = {"compaction": self.compaction_copy} | (
            {} if self.erasing else {"erasure": self.erasure_copy}
        )
        for job, staging_table in blocking_tables.items():
            if self.spark.catalog.tableExists(quote_table_name(staging_table)):
                raise RuntimeError(
                    f"the {job} of {self.name} is running or was interrupted; let it finish first"
                )
        if storage.exists(self.spark, f"{self.folder}/_spark_metadata"):
            raise RuntimeError(
                f"{self.name} has the log of a streaming file sink, which would hide any other rows"
            )

    def _arranged(
        self, df: DataFrame, row_counts: Mapping[Partition, int]
    ) -> DataFrame:
        """Repartition for writing, salting large partitions so that a skewed day is written by multiple tasks."""
        rows_per_writer = min(
            self.rows_per_file,
            max(_MIN_ROWS_TO_SPLIT, sum(row_counts.values()) * _MAX_SHARE_PER_WRITER),
        )
        writer_counts = {
            partition: math.ceil(count / rows_per_writer)
            for partition, count in row_counts.items()
        }
        if large_partitions := [
            (*partition, num_writers)
            for partition, num_writers in writer_counts.items()
            if num_writers > 1
        ]:
            writer_counts_df = broadcast(
                create_literal_df(
                    self.spark,
                    large_partitions,
                    "the_date string, file_no string, writers bigint",
                )
            )
            writer_id = salt(df.columns, coalesce("writers", lit(1)))
            df = df.join(writer_counts_df, list(PARTITION_COLUMNS), "left").withColumn(
                "writer", writer_id
            )
        else:
            df = df.withColumn("writer", lit(0))
        return self.by_writer(df, sum(writer_counts.values()), sum(row_counts.values()))


def _parse_partition_path(relative_path: str) -> Partition:
    return Partition(
        *(
            unquote(segment.partition("=")[2])
            for segment in relative_path.split("/")[:-1]
        )
    )


def _partition_clause(partition: Partition) -> str:
    values = (
        f"{column} = {quote_string_literal(value or _HIVE_DEFAULT_PARTITION)}"
        for column, value in partition._asdict().items()
    )
    return f"PARTITION ({', '.join(values)})"
