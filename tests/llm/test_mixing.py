"""Test per-source targets, exponentially tilted sampling rates and their rounding to copy counts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from rulesieve.llm import mixing, queries
from rulesieve.session import session_settings
from tests.helpers import get_executed_plan, read_records
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_records,
    with_clashing_columns,
    split_words,
)


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def sum_by_source(plan, value_fn):
    totals = defaultdict(float)
    for row in plan:
        totals[row.source] += value_fn(row)
    return dict(totals)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    targets = mixing.capped_targets(
        np.array([5.0, 2, 1, 0]), np.array([10, 50, 500, 99]), 100
    )
    assert targets.tolist() == [10, 50, 40, 0]


def test_query_meets_targets_and_is_deterministic(spark, medium_dir):
    plan = queries.source_mix(spark, medium_dir).collect()
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_records(medium_dir, "documents")
    }
    assert {row.doc_id: row.size for row in plan} == sizes
    source_sizes = sum_by_source(plan, lambda row: row.size)
    assert {row.source: row.source_size for row in plan} == source_sizes
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_targets(source_sizes)
    )
    assert sum_by_source(plan, lambda row: row.taken) == pytest.approx(
        reference_targets(source_sizes), rel=0.005
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert sorted(queries.source_mix(spark, medium_dir).collect()) == sorted(plan)


def test_rates_are_exponentially_tilted_and_meet_constraints(spark):
    df = spark.range(1, 301).select(
        col("id").alias("doc_id"),
        (col("id") % 3).cast("string").alias("source"),
        (col("id") ** 2).alias("n"),
    )
    plan = mixing.plan_mix(
        df, {"0": 1, "1": 30}, total_share=0.9, max_copies=3, size=col("n")
    ).collect()
    targets = {row.source: row.target for row in plan}
    assert sum_by_source(plan, lambda row: row.rate * row.size) == pytest.approx(
        targets, rel=1e-5
    )
    for source in "01":
        tilts = [
            math.log(row.rate / 0.9) / row.size
            for row in plan
            if row.source == source and row.rate < 3
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts))
    assert max(row.copies for row in plan) == 3
    assert {row.copies for row in plan if row.source == "2"} == {0}
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in plan
    )


def test_source_of_identical_documents_meets_target_without_shuffle(spark):
    identical_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "'a b' AS text"
    )
    mixed_df = mixing.mix(identical_df, {"hot": 1}, total_share=0.3)
    assert " Exchange " not in get_executed_plan(mixed_df)
    assert mixed_df.count() == 6_000


def test_handles_edge_cases_and_clashing_columns(spark, as_if_large):
    df = with_clashing_columns(
        documents(spark, make_edge_case_records()), "size", "COPIES", "rate"
    )
    plan = mixing.plan_mix(df, queries.repeating_weights, 1.5).collect()
    targets = reference_targets(
        sum_by_source(plan, lambda row: len(split_words(row.text)))
    )
    assert Counter(tuple(row[:4]) for row in plan) == Counter(make_edge_case_records())
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.copies for row in plan if not split_words(row.text)} == {0}

    mixed_df = mixing.mix(df, queries.repeating_weights, total_share=1.5)
    assert mixed_df.columns == df.columns
    mixed_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert preserves_extra_columns(mixed_rows)


@pytest.mark.parametrize("listed", [[], [(1, None), (2, "")]])
def test_empty_input_or_empty_texts_return_no_rows(spark, listed):
    assert (
        mixing.mix(documents(spark, listed), queries.repeating_weights).collect() == []
    )
