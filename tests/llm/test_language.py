"""Test the language identification GRU's gradients and its accuracy on held-out texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from rulesieve.llm import language, queries
from rulesieve.llm.gru import BidirectionalGRU
from tests.helpers import read_records
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    preserves_extra_columns,
    make_edge_case_records,
    generate_prose,
    with_clashing_columns,
)

TRAINING_ROWS = [
    (doc_id, generate_prose(doc_id, lang=lang), lang)
    for doc_id in range(20)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_records = [(1, None, "xx"), (2, "123", "xx"), (3, generate_prose(3), None)]
    return language.fit_language_model(
        with_clashing_columns(
            documents(spark, TRAINING_ROWS + invalid_records), "turn"
        ),
        steps=80,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGRU.random(3, 4, rng, np.float64)
    batch = (
        rng.integers(5, size=(6, 9)),
        rng.random((6, 9)) < 0.8,
        rng.integers(4, size=6),
    )
    for weights, gradient in zip(network, network.gradient(*batch)[1], strict=True):
        step = 1e-6 * rng.normal(size=weights.shape)
        weights += step
        loss_plus = network.gradient(*batch)[0]
        weights -= 2 * step
        assert loss_plus - network.gradient(*batch)[0] == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )
        weights += step


def test_query_is_accurate_on_held_out_split(spark, medium_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_records(medium_dir, "documents")
    }
    predictions = queries.language_predictions(spark, medium_dir).collect()
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(languages)
    ]
    assert sorted(row[:2] for row in predictions) == expected_split
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_labels_every_position_and_pools_over_full_text(model):
    window = np.frombuffer(
        generate_prose(90).encode()[:32] + generate_prose(90, lang="cc").encode()[:32],
        np.uint8,
    )
    assert model.network.label(window[None]).shape == (64, 3, 1)
    aa_text = generate_prose(91, 2_000)
    bb_text = generate_prose(92, 3_000, "bb")
    (pooled,) = model.probabilities(pa.array([f"{aa_text} {bb_text}"]))
    assert model.languages == ["aa", "bb", "cc"]
    assert pooled[1] == pytest.approx(
        len(bb_text.encode()) / len((aa_text + bb_text).encode()), abs=0.05
    )


def test_drops_unknown_script_and_mixed_language_texts(spark, model):
    mixed_text = " ".join(
        generate_prose(93, 300, lang).encode()[:900].decode(errors="ignore")
        for lang in SYLLABLES
    )
    texts = [generate_prose(93, lang="cc"), "这是一段编造的文字。" * 20, mixed_text]
    identified_df = language.drop_unidentified(
        documents(spark, enumerate(texts)), model
    )
    assert [row.doc_id for row in identified_df.collect()] == [0]


def test_model_is_independent_of_ids_and_partitioning(spark, model):
    null_id_records = [
        (None, text, lang) for _, text, lang in reversed(TRAINING_ROWS)
    ] + [(None, None, "xx"), (None, "", "xx")]
    retrained = language.fit_language_model(
        documents(spark, null_id_records).repartition(3), steps=80
    )
    assert all(
        np.array_equal(*pair)
        for pair in zip(model.network, retrained.network, strict=True)
    )


def test_handles_edge_cases_and_clashing_columns(spark, model, as_if_large):
    df = with_clashing_columns(
        documents(spark, make_edge_case_records()), "score", "lang_pred"
    )
    predictions = language.predict_language(df, model).collect()
    assert [tuple(row[:4]) for row in predictions] == make_edge_case_records()
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
    identified_df = language.drop_unidentified(df, model, min_score=0.9)
    assert identified_df.columns == df.columns
    assert identified_df.count() == sum(row.score >= 0.9 for row in predictions) > 30
    assert preserves_extra_columns(identified_df.collect())


@pytest.mark.parametrize(
    ("lessons", "expected"), [([], ("und", 0.0)), ([(1, "only", "xx")], ("xx", 1.0))]
)
def test_handles_empty_or_single_language_training_set(spark, lessons, expected):
    model = language.fit_language_model(documents(spark, lessons))
    assert [
        row[-2:]
        for row in language.predict_language(
            documents(spark, [(1, "text")]), model
        ).collect()
    ] == [expected]
    assert language.predict_language(documents(spark, []), model).collect() == []
