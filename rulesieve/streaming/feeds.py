"""Streaming jobs that append labelled messages to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from rulesieve.operators.cohorts import Cohort, extract_all_cohorts
from rulesieve.operators.labelling import build_hit_rows
from rulesieve.operators.rules import RuleSet
from rulesieve.sinks.catalog import quote_table_name
from rulesieve.sinks.keyed import VersionedTable
from rulesieve.sinks.partitioned import get_or_create_result_table
from rulesieve.sources.tables import RESULT_COLUMNS, to_ddl_schema
from rulesieve.streaming.runs import StreamRunner, deduplicate_stream


def label_continuously(
    messages: DataFrame, rules: RuleSet, table: str, run: StreamRunner
) -> StreamingQuery:
    """Append the hit rows of incoming messages to a result table, which batch jobs may use between micro-batches."""
    return run.appending(
        build_hit_rows(messages, rules),
        get_or_create_result_table(messages.sparkSession, table),
    )


def label_once(
    messages: DataFrame, rules: RuleSet, table: str, run: StreamRunner
) -> StreamingQuery:
    """Append the first occurrence of each hit row, including ``row_key`` and excluding ``file_no``.

    The table is partitioned by ``version``, the micro-batch ID, so consumers can read it incrementally.
    """
    hits = (
        build_hit_rows(messages, rules, keep=("row_key",))
        .select("row_key", *RESULT_COLUMNS)
        .drop("file_no")
    )
    feed = VersionedTable.create(
        messages.sparkSession, table, to_ddl_schema(dict(hits.dtypes))
    )
    return run.for_each(
        deduplicate_stream(hits),
        lambda batch_df, batch_id: feed.write(batch_id, batch_df),
    )


def feed_cohorts(
    messages: DataFrame, rules: RuleSet, cohort: Cohort, table: str, run: StreamRunner
) -> StreamingQuery:
    """Route each new hit row to every cohort whose lookback window contains it.

    The feed is partitioned by cohort and ``increment``, the micro-batch ID, so customers read only their own
    partitions and a replayed micro-batch overwrites its earlier output.
    """
    spark, cohort = messages.sparkSession, cohort.fixed()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(table)} ({to_ddl_schema(RESULT_COLUMNS)}, increment bigint) "
        "USING ORC OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (file_no, increment)"
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_df = extract_all_cohorts(batch_df, cohort).withColumn(
            "increment", lit(batch_id)
        )
        routed_df.hint("rebalance", "file_no").write.insertInto(
            quote_table_name(table), overwrite=True
        )
        spark.catalog.refreshTable(quote_table_name(table))

    return run.for_each(
        build_hit_rows(cohort.narrowed(messages.filter(cohort.within_span())), rules),
        route_batch,
    )
