"""Keyed tables: merges, compaction, failure recovery and shuffle avoidance."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rulesieve.functions.literals import create_literal_df
from rulesieve.session import session_settings
from rulesieve.sinks import keyed
from rulesieve.sinks.keyed import KeyedTable
from tests.helpers import get_executed_plan, rows

SCHEMA = "name string, day int, amount int"
KEY_SCHEMA = "name string, day int"
KEY = ["name", "day"]


def make_amounts_df(spark, num_rows, amount):
    return spark.range(num_rows).selectExpr(
        "string(id) AS name", "0 AS day", f"{amount} AS amount"
    )


def get_operators_above_base_scan(df):
    """Return the plan operators above the base table scan, up to and including the nearest join or union."""
    plan_lines = get_executed_plan(df).splitlines()
    scan_index = next(
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "_base[" in line
    )
    consumer_index = next(
        i
        for i in range(scan_index, -1, -1)
        if "Join" in plan_lines[i] or "Union" in plan_lines[i]
    )
    return " ".join(plan_lines[consumer_index:scan_index])


@pytest.mark.parametrize("day", [None, "day"])
def test_keyed_table_matches_reference_dict_across_compactions_and_replays(
    spark, workspace, day
):
    rng, expected, keys = (
        random.Random(2),
        {},
        [("a", 1), ("b", 1), ("a", 2), ("a", -3)],
    )
    for version in range(8):
        table = KeyedTable.create(
            spark, workspace.table("keyed"), SCHEMA, KEY, day=day, max_versions=1
        )
        deleted_key, *upserted_keys = rng.sample(keys, rng.randint(1, 3))
        upserts_df = create_literal_df(
            spark, [(*key, version) for key in upserted_keys], SCHEMA
        )
        table.merge(
            version, upserts_df, create_literal_df(spark, [deleted_key], KEY_SCHEMA)
        )
        table.merge(version, create_literal_df(spark, [("replayed", 1, 0)], SCHEMA))
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | dict.fromkeys(upserted_keys, version)
        assert rows(table.read()) == Counter(
            (*key, value) for key, value in expected.items()
        )
    assert rows(table.current(create_literal_df(spark, keys, KEY_SCHEMA))) == rows(
        table.read()
    )
    assert spark.table(table.base).count() <= len(keys)
    assert rows(table.changes.read(), "version").keys() == {(7,)}


@pytest.mark.parametrize("day", [None, "day"])
def test_writes_from_interrupted_compaction_are_never_visible(
    spark, workspace, monkeypatch, day
):
    table = KeyedTable.create(
        spark, workspace.table("keyed"), SCHEMA, KEY, day=day, max_versions=0
    )
    original_insert = keyed._insert
    table.merge(0, create_literal_df(spark, [("a", 1, 1)], SCHEMA))

    def insert_then_fail(*args):
        original_insert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed, "_insert", insert_then_fail)
        table.merge(1, create_literal_df(spark, [("a", 1, 2), ("lost", 5, 2)], SCHEMA))
    assert rows(table.read()) == {("a", 1, 1): 1}
    table.merge(1, create_literal_df(spark, [("b", 2, 3)], SCHEMA))
    assert rows(table.read()) == {("a", 1, 1): 1, ("b", 2, 3): 1}


def test_reads_and_small_merges_do_not_shuffle_or_rewrite_base_table(spark, workspace):
    table = KeyedTable.create(
        spark, workspace.table("keyed"), SCHEMA, KEY, max_versions=1
    )
    table.merge(0, make_amounts_df(spark, 1_000, 0))
    base_files = set(spark.table(table.base).inputFiles())
    for version in (1, 2, 3):
        table.merge(version, make_amounts_df(spark, version, version))
    assert set(spark.table(table.base).inputFiles()) == base_files
    assert table.read().agg(count("*"), F.sum("amount")).first() == (1_000, 9)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for df in (
            table.read(),
            table.current(make_amounts_df(spark, 5, 0).select(*KEY)),
        ):
            assert "Join" in get_operators_above_base_scan(df)
            assert "Exchange" not in get_operators_above_base_scan(df)
