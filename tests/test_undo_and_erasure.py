"""Tests for rolling back runs and erasing mobile IDs, including interrupted and retried jobs."""

from collections import Counter
from pathlib import Path

import pyarrow.orc
import pytest

from rulesieve.plans.erasure import erase
from rulesieve.plans.history import RunHistory
from rulesieve.sinks.partitioned import PartitionedTable, get_or_create_result_table
from rulesieve.sources import selections
from tests.helpers import (
    get_data_file_mtimes,
    make_df,
    make_hit,
    message,
    rows,
    make_rule,
    rule_set,
)

DAYS = [f"2021-11-0{day}" for day in range(1, 5)]


@pytest.fixture
def table(spark, workspace):
    hits_table = get_or_create_result_table(spark, workspace.table("hits"))
    records = [
        make_hit("gone", DAYS[0]),
        make_hit("stays", DAYS[0]),
        make_hit(None, DAYS[0]),
        make_hit("gone", DAYS[1]),
        make_hit("GONE", DAYS[2]),
    ]
    hits_table.append(make_df(spark, "master_hits", records))
    return hits_table


def run_labelling(table, label, days):
    source_df = make_df(
        table.spark, "sms_messages", (message("a", day) for day in days)
    )
    return RunHistory.of(table).label(
        source_df, selections.select_all(), rule_set(table.spark, make_rule(label, "a"))
    )


def stop_after_dropping_the_first_day(stopped, *_, **__):
    stopped.spark.sql(
        f"ALTER TABLE {stopped.name} DROP PARTITION (the_date = '{DAYS[0]}', file_no = 'f1')"
    )
    raise InterruptedError


def test_undo_is_idempotent_and_works_in_any_order(table):
    original_rows = rows(table.read())
    first_run = run_labelling(table, "x", [DAYS[0], DAYS[1], DAYS[3]])
    second_run = run_labelling(table, "y", DAYS[1:2])
    empty_run = run_labelling(table, "z", [])
    untouched_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(table).items()
        if DAYS[1] in path or DAYS[2] in path
    }
    for run_id in (empty_run, first_run):
        RunHistory.of(table).undo(run_id)
    assert rows(table.read(), "the_date", "rule_hit") == {
        (DAYS[0], "old"): 3,
        (DAYS[1], "y"): 1,
        (DAYS[2], "old"): 1,
    }
    assert untouched_mtimes.items() < get_data_file_mtimes(table).items()
    assert table.partitions().count() == 3

    RunHistory.of(table).undo(second_run)
    mtimes_before = get_data_file_mtimes(table)
    RunHistory.of(table).undo(first_run)
    assert (rows(table.read()), get_data_file_mtimes(table)) == (
        original_rows,
        mtimes_before,
    )
    with pytest.raises(ValueError, match="no recorded run"):
        RunHistory.of(table).undo(99)


def test_interrupted_undo_completes_on_retry(table, monkeypatch):
    original_rows = rows(table.read())
    run_id = run_labelling(table, "x", DAYS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "insert", stop_after_dropping_the_first_day)
        RunHistory.of(table).undo(run_id)
    RunHistory.of(table).undo(run_id)
    assert rows(table.read()) == original_rows


def test_interrupted_erasure_resumes_logs_once_and_preserves_other_rows(
    spark, workspace, table, monkeypatch
):
    request_df = make_df(
        spark,
        "cohort_members",
        (
            {"mobile_id": mobile_id}
            for mobile_id in ("gone", "gone", "unknown", "", None)
        ),
    )
    log_table = workspace.table("log")
    untouched_paths = {path for path in get_data_file_mtimes(table) if DAYS[2] in path}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "insert", stop_after_dropping_the_first_day)
        erase(request_df, [table], log_table)
    with pytest.raises(RuntimeError, match="erasure"):
        table.append(make_df(spark, "master_hits", [make_hit("p")]))
    for _ in range(2):
        erase(request_df, [table], log_table)
    assert rows(table.read(), "mobile_id") == Counter([("stays",), (None,), ("GONE",)])
    assert rows(table.partitions(), "the_date").keys() == {(DAYS[0],), (DAYS[2],)}
    assert rows(spark.table(log_table), "the_date", "erased_rows") == {
        (DAYS[0], 1): 1,
        (DAYS[1], 1): 1,
    }
    assert untouched_paths < get_data_file_mtimes(table).keys()


def test_erased_mobile_id_is_purged_from_all_files_and_not_restored_by_undo(
    spark, workspace, table
):
    run_id = run_labelling(table, "x", DAYS[:1])
    erase(
        make_df(spark, "cohort_members", [{"mobile_id": "gone"}]),
        [table],
        workspace.table("log"),
    )
    files = list(Path(workspace.folder.removeprefix("file:")).rglob("*.orc"))
    assert files
    assert not any(
        "gone" in row.values()
        for file in files
        for row in pyarrow.orc.read_table(file).to_pylist()
    )
    RunHistory.of(table).undo(run_id)
    assert rows(table.read(), "mobile_id") == Counter([("stays",), (None,), ("GONE",)])
