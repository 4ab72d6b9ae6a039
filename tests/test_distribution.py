"""Tests for joins and graphs with skewed keys, with broadcasts disabled to simulate large inputs."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from rulesieve.functions.literals import create_literal_df
from rulesieve.operators.components import connected_components
from rulesieve.operators.distribution import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    LookupSize,
    lookup_join,
    prefilter_by_key,
)
from rulesieve.queries import deliveries
from rulesieve.session import session_settings
from tests.helpers import get_executed_plan, rows, run_equivalent_sql


@pytest.fixture
def without_broadcasts(spark):
    settings = {
        BROADCAST_BYTES[0]: "2000",
        ROWS_PER_TASK[0]: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def facts(spark):
    return spark.range(900).select(
        "id", when(col("id") < 300, 0).when(col("id") < 880, col("id")).alias("key")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 1_000, 2).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(without_broadcasts, facts, lookup, how):
    joined_df = lookup_join(facts, lookup, ["key"], how)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert rows(joined_df) == rows(facts.join(lookup, "key", how))


def test_hot_key_is_split_across_partitions(spark, without_broadcasts, facts, lookup):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        key_partition_counts = rows(
            lookup_join(facts, lookup, ["key"]).select("key", spark_partition_id())
        )
    assert (
        max(count for (key, _), count in key_partition_counts.items() if key == 0) < 120
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10)
    retained_ids = {
        key
        for (key,) in rows(
            prefilter_by_key(
                spark.range(100_000), keys_df, "id", LookupSize.of(keys_df)
            )
        )
    }
    assert retained_ids >= set(range(0, 100_000, 10))
    assert len(retained_ids) < 12_000


def test_small_lookup_is_broadcast(facts, lookup):
    assert "BroadcastHashJoin" in get_executed_plan(lookup_join(facts, lookup, ["key"]))


@pytest.mark.parametrize(
    "query",
    [
        deliveries.cohort_extract_job,
        deliveries.cohort_extract_point_in_time,
        deliveries.cohort_coverage,
        deliveries.cohort_window_features,
    ],
)
def test_query_matches_equivalent_sql_without_broadcasts(
    spark, without_broadcasts, odd_dir, query
):
    assert rows(query(spark, odd_dir)) == run_equivalent_sql(query, odd_dir)[1]


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(60)] + [
        ("star", f"star{i}") for i in range(60)
    ]
    random.Random(0).shuffle(edges)
    actual = connected_components(
        create_literal_df(spark, [*edges, ("alone", "alone")], "x string, y string")
    ).collect()
    assert len(actual) == 122
    assert (
        len({component for _, component in actual})
        == len({(node[:4], component) for node, component in actual})
        == 2
    )
