"""Test incremental token counts against full tokenization of the edited texts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, upper, when
from tokenizers import Tokenizer, pre_tokenizers

from rulesieve.functions.literals import create_literal_df
from rulesieve.llm.token_trees import IncrementalTokenCounter, count_tokens, with_edits
from rulesieve.llm.tokens import (
    SegmentEncoder,
    distribute_tokenizer,
    resolve_tokenizer_path,
)
from rulesieve.storage import materialize
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    make_edge_case_records,
    generate_prose,
    with_clashing_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDIT_LOG_SCHEMA = "doc_id bigint, start bigint, deleted bigint, inserted string"
FRAGMENTS = [*"ab  \n\t'.1é中😀\u00a0\u2028\u3000\u0085\u0301\x1c\x00Σ"]
FRAGMENTS += ["'s", "'ll", " the", " Éµß", ",", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def tokenizer(request):
    return Tokenizer.from_file(resolve_tokenizer_path(request.param))


def encode_full_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_segment_encoding_matches_full_encoding_when_cache_overflows(tokenizer):
    encoder = SegmentEncoder(tokenizer.to_str(), remembered=20)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.none() | TEXTS, max_size=5))
    def check_token_ids(texts):
        ids, offsets = encoder.ids(pa.array(["skipped", *texts], pa.string())[1:])
        ids_per_text = [
            ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))
        ]
        assert ids_per_text == [encode_full_text(tokenizer, text) for text in texts]

    check_token_ids()


def test_token_counts_and_tree_sums_stay_correct_after_repeated_edits(tokenizer):
    rng = random.Random(0)
    counter = IncrementalTokenCounter(
        SegmentEncoder(tokenizer.to_str()), leaf_segments=2
    )

    def generate_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts, trees = [generate_text(150) for _ in range(60)], [None] * 60
    for _ in range(25):
        edits, expected = [], []
        for text in texts:
            edit_offsets = sorted(
                rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randint(0, 4)))
            )
            edits.append([])
            for start, limit in reversed(
                list(zip(edit_offsets, [*edit_offsets[1:], len(text)]))
            ):
                deleted = min(rng.choice([0, 1, 3, 500]), limit - start)
                edits[-1].append(
                    {
                        "start": start,
                        "deleted": deleted,
                        "inserted": generate_text(rng.choice([1, 60])),
                    }
                )
                text = (
                    text[:start] + edits[-1][-1]["inserted"] + text[start + deleted :]
                )
            expected.append(text)
        updated = counter.update(texts, trees, edits)
        texts, trees = [row["text"] for row in updated], [
            row["tree"] for row in updated
        ]
        assert texts == expected
        assert [row["n_tokens"] for row in updated] == [
            len(encode_full_text(tokenizer, text)) for text in texts
        ]
        for sums in (tree[name] for tree in trees for name in ("chars", "tokens")):
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_reuses_stored_tree_and_reencodes_only_edited_leaves(spark):
    path = resolve_tokenizer_path(BYTE_BPE)
    text = generate_prose(0, 5_000)
    stored_df = materialize(
        count_tokens(documents(spark, [(1, text), (2, text)]), path)
    )
    # Zero the root count to detect tree reuse: re-encoding the full text would overwrite it.
    with_zero_root = concat(lit([0, 0]), F.slice("tree.tokens", 3, 10**6))
    zeroed_df = stored_df.withColumn(
        "tree", col("tree").withField("tokens", with_zero_root)
    )
    changed_df = zeroed_df.withColumn(
        "text", when(col("doc_id") == 2, upper("text")).otherwise(col("text"))
    )
    edited_df = with_edits(
        changed_df,
        create_literal_df(spark, [(1, 9_000, 4, " new words ")], EDIT_LOG_SCHEMA),
    )
    edited_row, stale_row = (
        count_tokens(edited_df, path, col("tree"), col("edits"))
        .orderBy("doc_id")
        .collect()
    )
    tokenizer = Tokenizer.from_file(path)
    assert edited_row.text == text[:9_000] + " new words " + text[9_004:]
    assert edited_row.n_tokens == len(
        encode_full_text(tokenizer, edited_row.text)
    ) - len(encode_full_text(tokenizer, text))
    assert 0 < edited_row.reencoded_chars < 300
    assert stale_row.n_tokens == len(encode_full_text(tokenizer, text.upper()))


def test_handles_edge_case_edits(spark):
    edit_log = [
        (1, -5, 6, "A"),
        (1, 2, 3, "X"),
        (1, 3, 1, "Y"),
        (1, 99, 9, "!"),
        (1, 99, 9, "!"),
        (1, None, 3, "lost"),
    ]
    edit_log += [(2, 0, None, "new"), (3, 0, 99, None), (None, 0, 0, "nobody")]
    df = documents(
        spark, [(1, "abcdefg"), (2, None), (3, "gone"), (4, None), (None, "x")]
    )
    edited_df = with_edits(df, create_literal_df(spark, edit_log, EDIT_LOG_SCHEMA))
    result = count_tokens(
        edited_df, resolve_tokenizer_path(BYTE_BPE), edits=col("edits")
    )
    assert {row.doc_id: row.text for row in result.collect()} == {
        1: "AbXYfg!",
        2: "new",
        3: "",
        4: None,
        None: "x",
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark, as_if_large):
    path = resolve_tokenizer_path(BYTE_BPE)
    actual = count_tokens(
        with_clashing_columns(
            documents(spark, make_edge_case_records()), "tree", "edits"
        ),
        path,
    ).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, text, len(encode_full_text(tokenizer, text)))
        for doc_id, text, *_ in make_edge_case_records()
    ]
    assert [(row.doc_id, row.text, row.n_tokens) for row in actual] == expected
    assert preserves_extra_columns(actual)
    assert count_tokens(documents(spark, []), path).collect() == []


def test_rejects_tokenizer_that_does_not_encode_words_independently(spark, tmp_path):
    unsupported_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    unsupported_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    unsupported_tokenizer.save(str(tmp_path / "changed.json"))
    with pytest.raises(ValueError, match="each word on its own"):
        distribute_tokenizer(spark, str(tmp_path / "changed.json"))
