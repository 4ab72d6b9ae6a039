"""Freshness SLA alerts computed from the streaming scheduler log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from rulesieve.functions.calendar import SECONDS_PER_DAY
from rulesieve.functions.literals import create_literal_df
from rulesieve.operators.source_health import (
    FRESHNESS_SLA,
    sla_deadline,
    get_landing_outcomes,
)
from rulesieve.sinks.keyed import KeyedTable, VersionedTable
from rulesieve.sources.tables import PARTITION_COLUMNS
from rulesieve.storage import materialize, release_materialized
from rulesieve.streaming.runs import StreamRunner

_PARTITION_SCHEMA = "the_date string, file_no string"
_LOG_ENTRY_COLUMNS = (*PARTITION_COLUMNS, "stage", "logged_at", "day")


def alert_on_overdue(
    batch_log: DataFrame, table: str, run: StreamRunner
) -> StreamingQuery:
    """Maintain a table of alerts for landed partitions that did not finish within the freshness SLA.

    The latest ``logged_at`` seen is the event-time clock. ``landed`` and ``finished`` entries are stored by day, and
    a micro-batch reads only the days around its own entries and the previous clock. An alert is raised when a landing
    becomes overdue or arrives already overdue, and is retracted if a late-arriving entry shows it finished on time.
    """
    spark = batch_log.sparkSession
    schema = f"{_PARTITION_SCHEMA}, stage string, logged_at timestamp, day int"
    entry_table = KeyedTable.create(
        spark, f"{table}_entries", schema, _LOG_ENTRY_COLUMNS, day="day"
    )
    clock_table = VersionedTable.create(spark, f"{table}_clock", "micros bigint")
    schema = f"{_PARTITION_SCHEMA}, landed_at timestamp, due_at timestamp"
    alert_table = KeyedTable.create(
        spark, table, schema, [*PARTITION_COLUMNS, "landed_at"]
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        previous_micros = (
            clock_table.read()
            .filter(col("version") == batch_id - 1)
            .agg(F.max("micros"))
            .first()[0]
        )
        current_micros = batch_df.agg(
            greatest(F.max(unix_micros("logged_at")), lit(previous_micros))
        ).first()[0]
        previous_ts, current_ts = (
            timestamp_micros(lit(micros).cast("long"))
            for micros in (previous_micros, current_micros)
        )

        relevant_entries = batch_df.filter(
            col("stage").isin("landed", "finished")
        ).withColumn("day", _epoch_day())
        new_entries = relevant_entries.select(*_LOG_ENTRY_COLUMNS).dropna().distinct()
        timestamps = new_entries.select("logged_at").union(
            spark.range(1).select(previous_ts)
        )
        days = timestamps.select(
            explode(
                sequence(_epoch_day(-FRESHNESS_SLA), _epoch_day(FRESHNESS_SLA))
            ).alias("day")
        )
        outcomes = get_landing_outcomes(
            entry_table.current(days.distinct()).unionByName(new_entries)
        )
        sla_df = materialize(outcomes.withColumn("due_at", sla_deadline("landed_at")))

        def filter_newly_logged(df: DataFrame, stage: str) -> DataFrame:
            stage_entries = new_entries.filter(col("stage") == stage).withColumnRenamed(
                "logged_at", f"{stage}_at"
            )
            return df.join(
                stage_entries, [*PARTITION_COLUMNS, f"{stage}_at"], "left_semi"
            )

        met_sla = (col("finished_at") <= col("due_at")).eqNullSafe(True)
        was_due = col("due_at") < previous_ts
        overdue_df = sla_df.filter(~met_sla & (col("due_at") < current_ts))
        new_alerts = overdue_df.filter(~was_due.eqNullSafe(True)).unionByName(
            filter_newly_logged(overdue_df.filter(was_due), "landed")
        )
        retracted_alerts = filter_newly_logged(
            sla_df.filter(met_sla & was_due), "finished"
        )
        alert_table.merge(
            batch_id, new_alerts.select(*alert_table.key, "due_at"), retracted_alerts
        )
        entry_table.merge(batch_id, new_entries)
        clock_table.write(
            batch_id, create_literal_df(spark, [(current_micros,)], "micros bigint")
        )
        clock_table.keep_only(batch_id - 1, batch_id)
        release_materialized(sla_df)

    return run.for_each(batch_log, update_alerts)


def _epoch_day(offset: timedelta = timedelta()) -> Column:
    return floor(
        (unix_seconds("logged_at") + offset.total_seconds()) / SECONDS_PER_DAY
    ).cast("int")
