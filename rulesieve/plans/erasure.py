"""Erasure requests: delete all rows for the requested phones from result tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from rulesieve.functions.labels import is_non_empty
from rulesieve.operators.distribution import lookup_join
from rulesieve.plans.history import replaced_rows_table_name
from rulesieve.plans.maintenance import recover_compaction
from rulesieve.sinks.catalog import drop_table, quote_table_name, replace_table
from rulesieve.sinks.partitioned import PartitionedTable
from rulesieve.sources.tables import PARTITION_COLUMNS
from rulesieve.storage import materialize, release_materialized


def erase(
    request: DataFrame, tables: Iterable[PartitionedTable], log_table: str
) -> None:
    """Delete rows matching the request's ``mobile_id`` values from the tables and their rollback backups.

    Only affected partitions are rewritten. Their retained rows are first written to a staging table, so the
    next call can complete an interrupted erasure. Erased row counts are recorded per partition in ``log_table``.
    """
    spark = request.sparkSession
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(log_table)} "
        "(table_name string, the_date string, file_no string, erased_rows bigint, erasure_id string) "
        "USING ORC OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (erasure_id)"
    )
    mobile_ids = materialize(
        request.filter(is_non_empty("mobile_id")).select("mobile_id").distinct()
    )
    try:
        for table in tables:
            _erase_from(table, mobile_ids, log_table)
            if spark.catalog.tableExists(
                quote_table_name(replaced_rows_table_name(table))
            ):
                _erase_from(
                    replace(table, name=replaced_rows_table_name(table)),
                    mobile_ids,
                    log_table,
                )
    finally:
        release_materialized(mobile_ids)


def _erase_from(table: PartitionedTable, mobile_ids: DataFrame, log_table: str) -> None:
    recover_compaction(table)
    _overwrite_from_staging(table, log_table)
    matched_rows = lookup_join(
        table.read().select("mobile_id", *PARTITION_COLUMNS),
        mobile_ids,
        ["mobile_id"],
        "left_semi",
    )
    counts = materialize(
        matched_rows.groupBy(*PARTITION_COLUMNS).agg(count("*").alias("erased_rows"))
    )
    if not counts.isEmpty():
        retained_rows = lookup_join(
            table.read_listed(counts), mobile_ids, ["mobile_id"], "left_anti"
        )
        log_entries = counts.withColumn("erasure_id", lit(uuid4().hex))
        replace_table(
            retained_rows.unionByName(log_entries, allowMissingColumns=True),
            table.erasure_copy,
        )
        _overwrite_from_staging(table, log_table)
    release_materialized(counts)


def _overwrite_from_staging(table: PartitionedTable, log_table: str) -> None:
    """Apply and log any staged erasure. Staging holds the retained rows and one ``erased_rows`` entry per partition."""
    spark = table.spark
    if not spark.catalog.tableExists(quote_table_name(table.erasure_copy)):
        return
    staged = spark.table(quote_table_name(table.erasure_copy))
    log_entries = staged.filter(col("erased_rows").isNotNull()).withColumn(
        "table_name", lit(table.name)
    )
    replace(table, erasing=True).replace_listed(
        log_entries, staged.filter(col("erased_rows").isNull())
    )
    log_entries.select(
        *spark.table(quote_table_name(log_table)).columns
    ).write.insertInto(quote_table_name(log_table), overwrite=True)
    drop_table(spark, table.erasure_copy)
