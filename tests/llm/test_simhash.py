"""Test SimHash grouping against a Python reference implementation of fingerprints and all-pairs connected components."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from rulesieve.functions.literals import create_literal_df
from rulesieve.llm import linking, queries, simhash
from tests.helpers import read_records, rows
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_records,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_roots(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    roots = np.arange(len(values))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = next_roots
    return roots.tolist()


def reference_groups(records):
    fingerprints = [reference_fingerprint(text) for _, text in records]
    members, roots = {}, reference_roots(fingerprints)
    for root, (doc_id, _) in zip(roots, records, strict=True):
        members.setdefault(root, set()).add(doc_id)
    component_ids = (min(members[root] - {None}, default=None) for root in roots)
    return Counter(
        zip((doc_id for doc_id, _ in records), fingerprints, component_ids, strict=True)
    )


def collect_groups(df):
    return Counter(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in df.collect()
    )


def test_query_matches_all_pairs_reference(spark, small_dir):
    actual = Counter(
        (row[0], int(row[1], 16), row[2])
        for row in queries.simhash_groups(spark, small_dir).collect()
    )
    assert actual == reference_groups(
        [(row["doc_id"], row["text"]) for row in read_records(small_dir, "documents")]
    )
    assert len({component for *_, component in actual}) < actual.total()


def test_tiled_grouping_handles_edge_case_rows_and_many_near_duplicates(
    spark, as_if_large
):
    near_duplicates = [
        (1_000 + i, f"{generate_prose('crowd', 150)} {generate_prose(i, 5)}")
        for i in range(200)
    ]
    records = [*make_edge_case_records(), *near_duplicates]
    result = simhash.near_duplicate_groups(
        with_clashing_columns(documents(spark, records), "fingerprint"), part_rows=20
    )
    assert collect_groups(result) == reference_groups(
        [record[:2] for record in records]
    )


@pytest.mark.parametrize("max_distance", [0, 3, 7])
@pytest.mark.parametrize("corpus_size", [10, 10**7, 10**9, 10**12])
def test_index_finds_all_pairs_within_max_distance_at_any_shard_depth(
    corpus_size, max_distance
):
    rng, values = random.Random(1), []
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(6):
            flipped_bits = rng.sample(
                range(64), rng.randint(max(max_distance - 1, 0), max_distance + 1)
            )
            values.append(values[-1] ^ sum(1 << bit for bit in flipped_bits))
    union_find = linking.UnionFind(len(values))
    for mask in simhash.shard_masks(corpus_size, max_distance):
        union_find.link(
            np.arange(len(values)),
            simhash.link_shard(np.array(values, np.uint64), mask, max_distance).roots,
        )
    assert union_find.roots.tolist() == reference_roots(values, max_distance)


def test_fingerprint_bit_is_zero_on_tie(spark):
    (row,) = simhash.with_fingerprints(documents(spark, [(1, "A b C d")])).collect()
    assert row.fingerprint % 2**64 == xxhash.xxh64_intdigest(
        b"a b c", 42
    ) & xxhash.xxh64_intdigest(b"b c d", 42)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (generate_prose(seed) for seed in "abcd")
    records = [
        (7, text_a),
        (3, text_a.upper()),
        (3, text_a),
        (None, text_a),
        (5, text_c),
        *[(5, text_b), (None, text_d)] * 2,
    ]
    df = with_clashing_columns(
        documents(spark, [*records, (9, None), (8, "")]), "fingerprint", "component_id"
    )
    result = simhash.drop_near_duplicates(df)
    assert result.columns == df.columns
    deduplicated_rows = result.collect()
    assert Counter(
        (row.doc_id, row.text.lower()) for row in deduplicated_rows
    ) == Counter([(3, text_a), (5, text_b), (5, text_c), (None, text_d), (8, "")])
    assert preserves_extra_columns(deduplicated_rows)


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_chain_spanning_multiple_tasks_forms_one_component(spark):
    nodes = spark.range(202).select(
        col("id").alias("node"), (1_000 - col("id")).alias("first_id")
    )
    edges = create_literal_df(
        spark, [(i, i + 1) for i in range(200)], "a bigint, b bigint"
    )
    components_df = linking.with_component_ids(nodes, edges, edges_per_task=50)
    assert rows(components_df, "linked", "component_id") == {
        (True, 800): 201,
        (False, 799): 1,
    }
