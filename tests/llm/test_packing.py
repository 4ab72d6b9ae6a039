"""Test sum-of-squares bin packing against its definition, and check that packed sequences round-trip."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rulesieve.functions.literals import create_literal_df
from rulesieve.llm import packing, queries
from rulesieve.llm.tokens import resolve_tokenizer_path
from tests.helpers import read_records
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_records,
    with_clashing_columns,
)


def reference_chunks(records, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def sequence_lengths(packed_rows, capacity):
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    rng = random.Random(0)
    packer = packing.SumOfSquaresPacker(20, tokens=10**9)
    gaps = {}
    for _ in range(400):
        length = rng.randint(1, 20)
        candidates = {**gaps, "new": 20}
        min_cost = min(
            sum_of_squares(gaps | {key: gap - length})
            for key, gap in candidates.items()
            if gap >= length
        )
        sequence_id, offset = packer.place(length)
        assert offset == 20 - gaps.get(sequence_id, 20)
        gaps[sequence_id] = 20 - offset - length
        assert sum_of_squares(gaps) == min_cost


def test_packer_reuses_open_sequences_once_capacity_is_sufficient():
    packer = packing.SumOfSquaresPacker(10, tokens=30)
    assert {packer.place(length)[0] for length in (7, 7, 7, 2, 2, 2, 1, 1, 1)} == {
        0,
        1,
        2,
    }


def test_query_packs_all_tokens_with_little_unused_capacity(spark, medium_dir):
    packed_rows = queries.packed_pieces(spark, medium_dir).collect()
    expected = reference_chunks(
        [(row["doc_id"], row["text"]) for row in read_records(medium_dir, "documents")],
        2_048,
    )
    with_checksums = Counter((*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected)
    assert Counter(tuple(row[:5]) for row in packed_rows) == with_checksums
    lengths = sequence_lengths(packed_rows, 2_048)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2_048)


def test_edge_cases_round_trip_across_multiple_tasks(spark, as_if_large):
    df = with_clashing_columns(
        documents(spark, [*make_edge_case_records(), (7, "a " * 511), (8, "a " * 512)]),
        "length",
        "ids",
    )
    chunks_df = packing.tokenize_into_pieces(
        df, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 512, end_id=0
    )
    packed_df = packing.pack(chunks_df, 512, pieces_per_task=60)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(sequence_lengths(packed_rows, 512)) == sorted(
        len(ids) // 4 for ids in sequences.values()
    )
    chunk_bytes = (
        bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    )
    unpacked = Counter(
        (*row[:4], ids) for row, ids in zip(packed_rows, chunk_bytes, strict=True)
    )
    assert unpacked == Counter(
        reference_chunks(df.select("doc_id", "text").collect(), 512)
    )


def test_handles_invalid_chunk_lengths_and_clashing_columns(spark):
    chunks_df = with_clashing_columns(
        create_literal_df(spark, zip([4, 6, None, 0, 11]), "length int"), "offset"
    )
    packed_rows = packing.pack(chunks_df, 10).collect()
    assert {row.length: row.offset for row in packed_rows} == {
        6: 0,
        4: 6,
        None: None,
        0: None,
        11: None,
    }
    assert preserves_extra_columns(packed_rows)


@pytest.mark.parametrize(("listed", "pieces"), [([], 0), ([(1, None), (2, "")], 2)])
def test_handles_empty_input_and_empty_texts(spark, listed, pieces):
    assert [
        row.length
        for row in queries.packing_manifest(documents(spark, listed)).collect()
    ] == [1] * pieces
