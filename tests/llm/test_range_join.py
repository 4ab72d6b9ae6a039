"""Test the range join against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from rulesieve.functions.literals import create_literal_df
from rulesieve.llm import linking, queries, range_join
from tests.helpers import read_records, rows
from tests.llm.corpora import with_clashing_columns


def make_embeddings(spark, records, element_type="float"):
    return create_literal_df(
        spark, records, f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_groups(vectors, min_cosine):
    matrix = np.array(vectors, np.float32).astype(float)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency, roots = matrix @ matrix.T / np.outer(
        norms, norms
    ) >= min_cosine, np.arange(len(matrix))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = next_roots
    return Counter(
        (i, int(adjacency[i].sum()) - 1, int(root), i == root)
        for i, root in enumerate(roots)
    )


@pytest.mark.parametrize(
    ("dimensions", "min_cosine"), [(3, 0.998), (6, 0.95), (64, 0.4)]
)
def test_finds_matches_across_cells_and_within_dense_cluster(
    spark, dimensions, min_cosine
):
    rng = np.random.default_rng(dimensions)
    scattered = rng.normal(size=(900, dimensions)) * rng.uniform(0.1, 9, (900, 1))
    cluster = 1 + rng.normal(size=(450, dimensions)) * math.sqrt(1 - min_cosine)
    vectors = rng.permutation(
        [*scattered, *cluster, *scattered[:20], *[cluster[0]] * 30]
    ).tolist()
    result_df = range_join.near_duplicate_vectors(
        make_embeddings(spark, enumerate(vectors)), min_cosine, 60, part_rows=70
    )
    assert rows(result_df) == brute_force_groups(vectors, min_cosine)


def test_multi_block_tile_matches_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(3_000, 3)).tolist()
    result_df = range_join.near_duplicate_vectors(
        make_embeddings(spark, enumerate(vectors)), 0.998, part_rows=1_600
    )
    assert rows(result_df) == brute_force_groups(vectors, 0.998)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng, tile_inputs = np.random.default_rng(0), []
    cluster = (
        1
        + rng.normal(size=(700, 64))
        * np.where(np.arange(700) < 640, 0.08, 0.25)[:, None]
    )
    vectors = rng.permutation([*cluster, *rng.normal(size=(1_400, 64))]).tolist()
    monkeypatch.setattr(
        range_join,
        "tiles",
        lambda *args: tile_inputs.append(args[0]) or linking.tiles(*args),
    )
    result_df = range_join.near_duplicate_vectors(
        make_embeddings(spark, enumerate(vectors)), part_rows=200
    )
    assert rows(result_df) == brute_force_groups(vectors, 0.95)
    assert rows(tile_inputs[0], "role")[linking.CORE,] >= 640


def test_clustered_vectors_are_assigned_to_few_cells():
    rng = np.random.default_rng(0)
    pivots = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    vectors = pivots.repeat(20, axis=0) + rng.normal(size=(1_280, 64)) * 0.04
    assignments, *_ = range_join.assign_cells(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), pivots, math.sqrt(0.1)
    )
    assert len(assignments) < 1.1 * len(vectors)


def test_query_matches_brute_force(spark, small_dir):
    records = sorted(
        read_records(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    assert rows(queries.embedding_groups(spark, small_dir)) == brute_force_groups(
        [row["embedding"] for row in records], 0.95
    )


def test_handles_edge_cases_exact_threshold_and_clashing_columns(spark, as_if_large):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 0.0],
    ]
    # The cosine similarity of (3, 4) and (4, 3) is exactly 0.96.
    records = [
        (20, [3.0, 4.0]),
        (21, [4.0, 3.0]),
        (None, [8.0, 6.0]),
        (30, [-1e300, 0.0]),
        (31, [-1e-300, -0.0]),
    ]
    records += [
        (40, [3.0, 4.0, 0.0]),
        (40, [3.0, 4.0, 0.0]),
        (None, [5.0]),
        *enumerate(invalid_vectors),
    ]
    df = with_clashing_columns(
        make_embeddings(spark, records, "double"), "kept", "copies"
    )
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    expected += [(40, 1, 40, True)] * 2 + [
        (None, 0, None, False),
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
    ]
    assert rows(range_join.near_duplicate_vectors(df, 0.96)) == Counter(expected)


def test_handles_empty_input(spark):
    assert range_join.near_duplicate_vectors(make_embeddings(spark, [])).collect() == []
