"""Streaming aggregations that keep keyed tables up to date, however late a message arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    posexplode,
    sequence,
    struct,
    substring,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rulesieve.functions.calendar import SECONDS_PER_DAY, valid_time, wall_clock_seconds
from rulesieve.functions.labels import format_labels, is_non_empty, parse_labels
from rulesieve.operators.labelling import build_hit_rows
from rulesieve.operators.rules import RuleSet
from rulesieve.sinks.keyed import KeyedTable
from rulesieve.storage import materialize, release_materialized
from rulesieve.streaming.runs import StreamRunner, deduplicate_stream


def count_hourly(
    messages: DataFrame, rules: RuleSet, table: str, run: StreamRunner
) -> StreamingQuery:
    """Maintain hit counts per event hour and label."""
    schema = "event_hour string, label string, hits bigint"
    target = KeyedTable.create(
        messages.sparkSession, table, schema, ["event_hour", "label"]
    )
    counts = (
        _build_timestamped_hits(messages, rules)
        .select(
            substring("time", 1, 13).alias("event_hour"),
            explode(parse_labels("rule_hit")).alias("label"),
        )
        .groupBy(*target.key)
        .agg(count("*").alias("hits"))
    )
    return run.upserting(counts, target)


def profile_phones(
    messages: DataFrame, rules: RuleSet, table: str, run: StreamRunner
) -> StreamingQuery:
    """Maintain each phone's hit count, distinct labels and latest labelled message.

    All aggregates are commutative and associative, so hot keys are partially aggregated before the shuffle.
    """
    schema = "mobile_id string, hits bigint, labels_seen string, last_time string, last_rule_hit string"
    target = KeyedTable.create(messages.sparkSession, table, schema, ["mobile_id"])
    latest_hit = F.max(struct("time", "rule_hit"))
    profiles = (
        _build_timestamped_hits(messages.filter(is_non_empty("mobile_id")), rules)
        .select("*", posexplode(parse_labels("rule_hit")).alias("place", "label"))
        .groupBy("mobile_id")
        .agg(
            count_if(col("place") == 0).alias("hits"),
            format_labels(collect_set("label")).alias("labels_seen"),
            latest_hit["time"].alias("last_time"),
            latest_hit["rule_hit"].alias("last_rule_hit"),
        )
    )
    return run.upserting(profiles, target)


def detect_bursts(
    messages: DataFrame,
    rules: RuleSet,
    table: str,
    run: StreamRunner,
    label: str,
    max_gap_seconds: int,
    min_messages: int = 2,
) -> StreamingQuery:
    """Maintain each phone's bursts of messages with ``label``: sessions with no gap over ``max_gap_seconds``.

    Sessions below ``min_messages`` are stored but hidden, because a late message can extend or merge them.
    A session is stored under every day it overlaps, and a micro-batch reads only its phones' sessions on days
    within one gap of its messages. Messages are pre-aggregated into fixed, gap-sized time buckets, so the
    per-phone window processes a few dozen rows for each of those days, regardless of message volume.
    """
    schema = "mobile_id string, first_time string, last_time string, messages bigint, day int"
    view_filter = f"messages >= {min_messages} AND day = unix_date(CAST(left(first_time, 10) AS DATE))"
    key = ["mobile_id", "first_time", "day"]
    target = KeyedTable.create(
        messages.sparkSession,
        table,
        schema,
        key,
        shown=view_filter,
        hidden=("day",),
        day="day",
    )
    events = deduplicate_stream(
        _build_timestamped_hits(
            messages.filter(is_non_empty("mobile_id")), rules.giving(label)
        )
        .filter(array_contains(parse_labels("rule_hit"), label))
        .select("mobile_id", "row_key", "time")
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        buckets = batch_df.groupBy(
            "mobile_id",
            floor(wall_clock_seconds("time") / (max_gap_seconds + 1)).alias("span"),
        ).agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("messages"),
        )
        lookup_keys = (
            _explode_sessions_by_day(buckets, max_gap_seconds)
            .select("mobile_id", "day")
            .distinct()
        )
        existing_df = materialize(target.current(lookup_keys).drop("day").distinct())
        merged_df = materialize(
            _merge_sessions(
                existing_df.unionByName(buckets.drop("span")), max_gap_seconds
            )
        )
        obsolete_df = existing_df.join(
            merged_df, ["mobile_id", "first_time"], "left_anti"
        )
        target.merge(
            batch_id,
            _explode_sessions_by_day(merged_df.subtract(existing_df)),
            _explode_sessions_by_day(obsolete_df),
        )
        release_materialized(existing_df, merged_df)

    return run.for_each(events, upsert_sessions)


def _build_timestamped_hits(messages: DataFrame, rules: RuleSet) -> DataFrame:
    timestamped_df = messages.withColumn("time", valid_time("event_time")).dropna(
        subset="time"
    )
    return build_hit_rows(timestamped_df, rules, keep=("row_key", "time"))


def _explode_sessions_by_day(sessions: DataFrame, margin_seconds: int = 0) -> DataFrame:
    """Return one row for each ``day`` a session overlaps, after padding both ends by ``margin_seconds``."""
    bounds = (
        wall_clock_seconds("first_time") - margin_seconds,
        wall_clock_seconds("last_time") + margin_seconds,
    )
    return sessions.withColumn(
        "day",
        explode(
            sequence(*(floor(bound / SECONDS_PER_DAY).cast("int") for bound in bounds))
        ),
    )


def _merge_sessions(sessions: DataFrame, max_gap_seconds: int) -> DataFrame:
    window = Window.partitionBy("mobile_id").orderBy("first_time", "last_time")
    previous_end = F.max(wall_clock_seconds("last_time")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        wall_clock_seconds("first_time") - previous_end <= max_gap_seconds
    ).eqNullSafe(True)
    return (
        sessions.withColumn("start", when(~is_continuation, col("first_time")))
        .withColumn("start", F.max("start").over(window))
        .groupBy("mobile_id", col("start").alias("first_time"))
        .agg(F.max("last_time").alias("last_time"), F.sum("messages").alias("messages"))
    )
