"""Streaming results match the equivalent SQL despite out-of-order data, restarts and micro-batch replays."""

import os
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest

from rulesieve.plans.maintenance import compact, get_file_layout
from rulesieve.queries import inputs, streams
from rulesieve.sinks.keyed import KeyedTable
from rulesieve.sinks.partitioned import (
    get_or_create_result_table,
    fill_null_partition_values,
)
from rulesieve.sources.tables import PARTITION_COLUMNS, TABLE_COLUMNS
from rulesieve.streaming import aggregates, feeds, freshness
from rulesieve.streaming.runs import StreamRunner, read_parquet_stream
from tests.helpers import (
    make_df,
    make_hit,
    message,
    get_executed_plan,
    read_records,
    rows,
    make_rule,
    rule_set,
    run_equivalent_sql,
)
from tests.odd_tables import write_with_reference_schema


@pytest.fixture
def run_in_increments(spark, workspace, small_dir, tmp_path):
    """Run a job once per micro-batch, giving each input file an earlier mtime than the previous one.

    The checkpoint commit is deleted after each run to simulate a crash between the write and the commit.
    """

    def run_batches(job, batches, source="sms_messages"):
        input_dir = tmp_path / "inbox"
        checkpoint_dir = tmp_path / "progress"
        table = workspace.table("result")
        input_dir.mkdir()
        for batch_id, batch in enumerate(batches):
            write_with_reference_schema(
                small_dir, source, batch, input_dir / f"{batch_id}.parquet"
            )
            os.utime(
                input_dir / f"{batch_id}.parquet",
                (0, datetime(2022 - batch_id, 1, 1).timestamp()),
            )
            stream = read_parquet_stream(spark, str(input_dir), TABLE_COLUMNS[source])
            job(
                stream, table=table, run=StreamRunner(str(checkpoint_dir))
            ).awaitTermination()
            for commit in (checkpoint_dir / "commits").glob(f"*{batch_id}*"):
                commit.unlink()
        result_df = spark.table(table).drop("increment", "version")
        return (
            fill_null_partition_values(result_df)
            if set(PARTITION_COLUMNS) <= set(result_df.columns)
            else result_df
        )

    return run_batches


def shuffle_and_split_records(data_dir, table):
    records = read_records(data_dir, table)
    random.Random(5).shuffle(records)
    return records[::2], records[1::2]


def test_burst_detection_resumes_and_handles_bursts_spanning_midnight(
    spark, run_in_increments
):
    rng = random.Random(3)
    minutes = {-10, 10, *rng.choices(range(-400, 2_000), k=120)}
    times = sorted(
        datetime(2021, 11, 12) + timedelta(minutes=minute) for minute in minutes
    )
    sessions = [[times[0]]]
    for time in times[1:]:
        sessions += [[]] * (time - sessions[-1][-1] > timedelta(minutes=30))
        sessions[-1].append(time)
    assert any(session[0].day != session[-1].day for session in sessions)

    messages = [
        message("a", event_time=str(time)) for time in rng.sample(times, len(times))
    ]
    job = partial(
        aggregates.detect_bursts,
        rules=rule_set(spark, make_rule("a", "a")),
        label="a",
        max_gap_seconds=1_800,
    )
    result_df = run_in_increments(job, [messages[:50], messages[40:90], messages[90:]])
    assert rows(result_df) == Counter(
        ("p", str(session[0]), str(session[-1]), len(session))
        for session in sessions
        if len(session) > 1
    )


def test_cohort_feed_resumes_from_checkpoint(spark, run_in_increments, odd_dir):
    job = partial(
        feeds.feed_cohorts,
        rules=inputs.rules(spark, odd_dir),
        cohort=inputs.load_cohort(spark, odd_dir),
    )
    result_df = run_in_increments(
        job, shuffle_and_split_records(odd_dir, "sms_messages")
    )
    assert rows(result_df) == run_equivalent_sql(streams.stream_cohort_feed, odd_dir)[1]


def test_alerts_are_retracted_when_on_time_finish_event_arrives_late(
    run_in_increments, odd_dir
):
    log = sorted(
        read_records(odd_dir, "batch_log"),
        key=lambda entry: (entry["stage"] == "finished", entry["logged_at"]),
    )
    result_df = run_in_increments(
        freshness.alert_on_overdue, [log[:40], log[40:90], log[90:]], "batch_log"
    )
    assert (
        rows(result_df)
        == run_equivalent_sql(streams.stream_freshness_alerts, odd_dir)[1]
    )


def test_late_message_merges_two_bursts(spark, run_in_increments):
    def make_messages_at(*times):
        return [message("a", event_time=f"2021-11-11 {time}") for time in times]

    job = partial(
        aggregates.detect_bursts,
        rules=rule_set(spark, make_rule("a", "a")),
        label="a",
        max_gap_seconds=1_800,
    )
    result_df = run_in_increments(
        job,
        [
            make_messages_at(
                "09:59:00", "10:00:00", "11:00:00", "11:01:00", "11:31:01"
            ),
            make_messages_at("10:30:00.9"),
        ],
    )
    assert rows(result_df) == Counter(
        [("p", "2021-11-11 09:59:00", "2021-11-11 11:01:00", 5)]
    )


def test_single_run_processes_file_backlog_with_duplicate_rows(
    spark, workspace, small_dir, tmp_path
):
    for batch_id in range(4):
        messages = [
            message("a", event_time=f"2021-11-11 10:0{minute}:00")
            for minute in range(batch_id + 1)
        ]
        write_with_reference_schema(
            small_dir, "sms_messages", messages, tmp_path / f"{batch_id}.parquet"
        )
    stream = read_parquet_stream(
        spark, str(tmp_path), TABLE_COLUMNS["sms_messages"], files_per_increment=1
    )
    table = workspace.table("bursts")
    runner = StreamRunner(workspace.path("progress"))
    query = aggregates.detect_bursts(
        stream,
        rule_set(spark, make_rule("a", "a")),
        table,
        runner,
        "a",
        max_gap_seconds=60,
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 4
    assert rows(spark.table(table)) == Counter(
        [("p", "2021-11-11 10:00:00", "2021-11-11 10:03:00", 4)]
    )


def test_stream_shares_table_with_batch_jobs_and_compaction(
    spark, workspace, run_in_increments
):
    table = get_or_create_result_table(spark, workspace.table("result"))
    table.append(make_df(spark, "master_hits", [make_hit("before")]))
    run_in_increments(
        partial(feeds.label_continuously, rules=rule_set(spark, make_rule("a", "a"))),
        [[message("a")]] * 2,
    )
    table.overwrite_partitions(
        make_df(spark, "master_hits", [make_hit("after", file_no="f2")])
    )
    assert compact(table).count() == 1
    assert rows(table.read(), "mobile_id") == {("before",): 1, ("p",): 2, ("after",): 1}
    assert rows(get_file_layout(table), "file_count") == {(1,): 2}


def test_materialized_cohort_is_not_recomputed_from_source(spark, odd_dir):
    cohort = inputs.load_cohort(spark, odd_dir).fixed()
    for df in (
        cohort.wanted_months,
        cohort.narrowed(make_df(spark, "master_hits", [make_hit("p")])),
    ):
        assert "Aggregate" not in get_executed_plan(df)
        assert not any("cohort_members" in file for file in df.inputFiles())


@pytest.mark.parametrize("source", ["sms_messages", "batch_log"])
def test_state_reads_per_micro_batch_are_bounded_and_late_row_is_processed(
    spark, workspace, small_dir, tmp_path, monkeypatch, source
):
    timestamps = [datetime(2021, 11, day, 10, tzinfo=UTC) for day in range(1, 20)]
    timestamps.append(datetime(2021, 11, 3, 10, 1, tzinfo=UTC))
    for batch_id, timestamp in enumerate(timestamps):
        entry = {
            "stage": "finished" if timestamp.minute else "landed",
            "logged_at": timestamp,
        }
        record = message(
            "a", str(timestamp.date()), event_time=str(timestamp)[:19], **entry
        )
        write_with_reference_schema(
            small_dir, source, [record], tmp_path / f"{batch_id}.parquet"
        )
        os.utime(tmp_path / f"{batch_id}.parquet", (0, 1e9 + batch_id))
    original_current = KeyedTable.current
    base_file_counts = []

    def spy_on_current(table, among):
        current_df = original_current(table, among)
        base_file_counts.append(
            sum("_base/" in file for file in current_df.inputFiles())
        )
        return current_df

    monkeypatch.setattr(KeyedTable, "current", spy_on_current)
    stream = read_parquet_stream(
        spark, str(tmp_path), TABLE_COLUMNS[source], files_per_increment=1
    )
    table = workspace.table("result")
    runner = StreamRunner(workspace.path("progress"))
    if source == "batch_log":
        freshness.alert_on_overdue(stream, table, runner).awaitTermination()
        overdue = Counter((f"2021-11-{day:02}",) for day in range(1, 19) if day != 3)
        assert rows(spark.table(table), "the_date") == overdue
    else:
        aggregates.detect_bursts(
            stream, rule_set(spark, make_rule("a", "a")), table, runner, "a", 60
        ).awaitTermination()
        assert rows(spark.table(table)) == {
            ("p", "2021-11-03 10:00:00", "2021-11-03 10:01:00", 2): 1
        }
    assert len(base_file_counts) == 20
    assert max(base_file_counts) <= 2
