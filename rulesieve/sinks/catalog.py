"""Table-level operations on the session catalog."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from rulesieve.sources.tables import to_ddl_schema

PARTITIONS_PER_STATEMENT = 500


def quote_table_name(table: str) -> str:
    """Quote each part of a qualified table name as a SQL identifier."""
    return ".".join(
        "`" + part.strip("`").replace("`", "``") + "`" for part in table.split(".")
    )


def quote_string_literal(text: str) -> str:
    """Quote a SQL string literal for DDL clauses that do not accept expressions. ``${...}`` is not substituted."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def staging_table_name(table: str) -> str:
    """Return the name of the staging table used by :func:`replace_table`."""
    return f"{table.removesuffix('`')}_staging"


def replace_table(df: DataFrame, table: str, files: int | None = None) -> DataFrame:
    """Create or replace an unpartitioned ORC table with the contents of ``df`` and return the new table.

    The data is written to a staging table that is swapped in only once complete, so a failed write preserves
    the existing rows. Output is split evenly into ``files`` files if given, otherwise into files of Spark's
    advisory size. Raises ValueError if ``df`` reads from the target table.
    """
    spark = df.sparkSession
    staging_table = staging_table_name(table)
    if spark.catalog.tableExists(quote_table_name(table)):
        _require_unpartitioned(spark, table)
        if _reads_from_table(df, spark.table(quote_table_name(table))):
            raise ValueError(
                f"{table} cannot be replaced by rows that are read from it"
            )
    # Create the table before inserting, so a killed run leaves no orphaned directory to block the next run.
    drop_table(spark, staging_table)
    spark.sql(
        f"CREATE TABLE {quote_table_name(staging_table)} ({to_ddl_schema(dict(df.dtypes))}) USING ORC"
    )
    (df.repartition(files) if files else df.hint("rebalance")).write.insertInto(
        quote_table_name(staging_table)
    )
    drop_table(spark, table)
    rename_table(spark, staging_table, table)
    return spark.table(quote_table_name(table))


def create_table_like(spark: SparkSession, table: str, like: str) -> None:
    """Create an empty table with the schema, format and partitioning of ``like``, unless it already exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(table)} LIKE {quote_table_name(like)}"
    )


def rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(
        f"ALTER TABLE {quote_table_name(table)} RENAME TO {quote_table_name(new_name)}"
    )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists. Partitioned tables are rejected so a misconfigured test run cannot delete history."""
    if spark.catalog.tableExists(quote_table_name(table)):
        _require_unpartitioned(spark, table)
        spark.sql(f"DROP TABLE {quote_table_name(table)}")


def _require_unpartitioned(spark: SparkSession, table: str) -> None:
    if any(
        column.isPartition
        for column in spark.catalog.listColumns(quote_table_name(table))
    ):
        raise ValueError(
            f"{table} is a partitioned table and will not be replaced or dropped as a whole"
        )


def _reads_from_table(query_df: DataFrame, table_df: DataFrame) -> bool:
    query_scans, table_scans = (
        df._jdf.queryExecution().analyzed().collectLeaves()
        for df in (query_df, table_df)
    )
    return any(
        query_scans.apply(i).sameResult(table_scans.head())
        for i in range(query_scans.size())
    )
