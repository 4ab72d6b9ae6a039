"""Test cross-entropy scores against pure-Python reference n-gram models."""

import math
import sys
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, lpad

from rulesieve.llm import cross_entropy, queries
from rulesieve.llm.batches import SLICE_BYTES
from rulesieve.operators.distribution import BROADCAST_BYTES
from rulesieve.session import session_settings
from rulesieve.storage import exists
from tests.helpers import read_records
from tests.llm.corpora import (
    run_corpus_sql,
    documents,
    make_edge_case_records,
    with_clashing_columns,
    split_words,
)


def reference_tokenize(text, vocabulary=None):
    # Lowercase each character independently, keeping one character if it expands to several.
    words = split_words("".join(character.lower()[0] for character in text or ""))
    return (
        words
        if vocabulary is None
        else [" ", *(word if word in vocabulary else "" for word in words), " "]
    )


def reference_model(texts, vocabulary, order, discount):
    ngram_counts = defaultdict(Counter)
    for tokens in (reference_tokenize(text, vocabulary) for text in texts):
        for i in range(1, len(tokens)):
            for context_length in range(min(order, i + 1)):
                ngram_counts[tuple(tokens[i - context_length : i])][tokens[i]] += 1
    totals = Counter(
        {context: counts.total() for context, counts in ngram_counts.items()}
    )
    backoff_mass = {
        context: sum(min(count, discount) for count in counts.values())
        for context, counts in ngram_counts.items()
    }

    def probability(context, token):
        counts = ngram_counts[context]
        total = totals[context]
        if not context:
            return (counts[token] + 1) / (total + len(vocabulary) + 2)
        backoff_prob = probability(context[1:], token)
        return (
            (max(counts[token] - discount, 0) + backoff_mass[context] * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    def compute_losses(text):
        tokens = reference_tokenize(text, vocabulary)
        contexts = (
            tuple(tokens[max(i - order + 1, 0) : i]) for i in range(1, len(tokens))
        )
        return [
            -math.log(probability(*pair))
            for pair in zip(contexts, tokens[1:], strict=True)
        ]

    return compute_losses


@pytest.mark.parametrize(
    ("order", "discount", "hot_grams"),
    [(1, 1.0, 1_000_000), (2, 1.0, 800), (3, 0.6, 3_000), (3, 1.0, 0), (6, 0.6, 3_000)],
)
def test_scores_match_reference_for_edge_cases_and_unseen_texts(
    spark, order, discount, hot_grams
):
    records = make_edge_case_records()
    df = with_clashing_columns(documents(spark, records), "target", "score")
    models = cross_entropy.fit_models(
        df, col("source") == "s0", col("source") != "s2", order, discount
    )
    scores = {
        row.doc_id: tuple(row[1:])
        for row in cross_entropy.score(df, models, hot_grams).collect()
    }

    target, background = (
        [text for _, text, _, source in records if source in sources]
        for sources in (["s0"], ["s0", "s1"])
    )
    vocabulary = {
        word
        for word, count in Counter(
            word for text in target for word in reference_tokenize(text)
        ).items()
        if count > 1
    }
    sizes = [
        sum(len(reference_tokenize(text)) + 1 for text in texts)
        for texts in (target, background)
    ]
    scaled_discount = discount * sizes[1] / sizes[0]
    references = [
        reference_model(target, vocabulary, order, discount),
        reference_model(background, vocabulary, order, scaled_discount),
    ]
    assert scores.keys() == {record[0] for record in records}
    for doc_id, actual in scores.items():
        target_nll, background_nll = (
            [
                loss
                for record in records
                if record[0] == doc_id
                for loss in model(record[1])
            ]
            for model in references
        )
        assert actual == pytest.approx(
            (
                len(target_nll),
                np.mean(target_nll),
                np.mean(background_nll),
                np.mean(target_nll) - np.mean(background_nll),
            ),
            abs=1e-9,
        )


def test_word_seen_twice_is_in_vocabulary_regardless_of_target_size(spark):
    target = [(doc_id, "a " * 100_000) for doc_id in range(25)] + [
        (25, "twice twice once")
    ]
    models = cross_entropy.fit_models(documents(spark, target), lit(True), order=1)
    scored_df = cross_entropy.score(
        documents(spark, enumerate(["twice", "once", "never"])), models
    )
    twice_loss, once_loss, unseen_loss = (
        row.target_loss for row in scored_df.orderBy("doc_id").collect()
    )
    assert once_loss == unseen_loss
    assert once_loss - twice_loss == pytest.approx(math.log(3 / 2) / 2)


@pytest.mark.parametrize("hot_words", [0, 200])
def test_joined_and_broadcast_vocabularies_give_same_scores(
    spark, as_if_large, hot_words
):
    df = documents(spark, make_edge_case_records())
    in_target = col("source") == "s0"
    broadcast, joined = (
        cross_entropy.fit_models(df, in_target, hot_words=limit)
        for limit in (1_000_000, hot_words)
    )
    assert (
        len(joined.vocabulary.frequent.value)
        <= hot_words
        < joined.vocabulary.size
        == broadcast.vocabulary.size
    )
    expected, actual = (
        cross_entropy.score(df, models, 800).orderBy("doc_id").collect()
        for models in (broadcast, joined)
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row), abs=1e-9) for row in expected
    ]


def test_query_matches_reference_sql(spark, medium_dir):
    scores = {
        row.doc_id: row.asDict()
        for row in queries.cross_entropy_scores(spark, medium_dir).collect()
    }
    expected = run_corpus_sql(queries.cross_entropy_scores, medium_dir)
    assert len(scores) == len(expected)
    assert all(
        scores[row["doc_id"]] == pytest.approx(row, abs=1e-9) for row in expected
    )


def test_held_out_good_documents_score_lower_than_bad_documents(spark, large_dir):
    is_good = {
        row["doc_id"]: row["quality"] == 1 for row in read_records(large_dir, "labels")
    }
    docs_df, labels_df = (
        queries.read(spark, large_dir, table) for table in ("documents", "labels")
    )
    corpus_df = docs_df.join(labels_df, "doc_id", "left")
    models = cross_entropy.fit_models(corpus_df, expr("quality = 1 AND doc_id % 2 = 0"))
    held_out = [
        row
        for row in cross_entropy.score(corpus_df, models).collect()
        if row.doc_id in is_good and row.doc_id % 2
    ]
    good_scores, bad_scores = (
        np.array([row.score for row in held_out if is_good[row.doc_id] == label])
        for label in (True, False)
    )
    assert (good_scores[:, None] < bad_scores).mean() > 0.95


def test_handles_empty_target_and_empty_input(spark):
    df = documents(spark, [(1, "a b c")])
    (row,) = cross_entropy.score(df, cross_entropy.fit_models(df, lit(None))).collect()
    assert (row.n_tokens, row.target_loss) == (4, pytest.approx(math.log(2)))
    empty_df = documents(spark, [])
    assert (
        cross_entropy.score(
            empty_df, cross_entropy.fit_models(empty_df, lit(True))
        ).collect()
        == []
    )


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_fitting_and_scoring_do_not_shuffle_one_row_per_ngram(spark, monkeypatch):
    # Synthetic texts sampled from a 200-word vocabulary, giving about 35,000 distinct bigrams.
    texts = (
        " ".join(map(str, words))
        for words in np.random.default_rng(0).integers(200, size=(4, 20_000))
    )
    df = documents(spark, enumerate(texts))
    shuffled_row_counts = []
    materialize = cross_entropy.materialize

    def materialize_with_metrics(step_df):
        step_df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(step_df._jdf.queryExecution().executedPlan())
        )
        return materialize(step_df)

    monkeypatch.setattr(cross_entropy, "materialize", materialize_with_metrics)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        models = cross_entropy.fit_models(df, col("doc_id") == 0, col("doc_id") == 1)
        scored_df = materialize_with_metrics(
            cross_entropy.score(df, models, hot_grams=0)
        )
    assert [row.n_tokens for row in scored_df.collect()] == [20_001] * 4
    assert 0 < max(shuffled_row_counts) < 10_000


class Step(NamedTuple):
    plan: str
    shuffled_bytes: int
    rows: int
    file: str


def shuffled_bytes(plan):
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_total = sum(shuffled_bytes(children.apply(i)) for i in range(children.size()))
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.fixture
def steps(spark, monkeypatch):
    """Record the plan, shuffle bytes, row count and first output file of each materialized step."""
    recorded_steps = []
    materialize = cross_entropy.materialize

    def materialize_with_metrics(df):
        row_count = len(df.collect())
        plan = df._jdf.queryExecution().executedPlan()
        materialized_df = materialize(df)
        recorded_steps.append(
            Step(
                plan.toString(),
                shuffled_bytes(plan),
                row_count,
                materialized_df.inputFiles()[0],
            )
        )
        return materialized_df

    monkeypatch.setattr(cross_entropy, "materialize", materialize_with_metrics)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield recorded_steps


def make_random_documents(spark, vocabulary_size):
    # 200 synthetic texts of 200 random numbers each.
    texts = (
        " ".join(map(str, words))
        for words in np.random.default_rng(0).integers(vocabulary_size, size=(200, 200))
    )
    return documents(spark, enumerate(texts)).repartition(
        spark.sparkContext.defaultParallelism
    )


def test_singleton_ngrams_are_not_materialized(spark, steps):
    models = cross_entropy.fit_models(make_random_documents(spark, 2_000), lit(True))
    assert models.vocabulary.size == 2_000
    assert max(step.rows for step in steps) < 3_000


def test_scoring_shuffles_in_batches_and_avoids_python_udfs(spark, steps):
    df = make_random_documents(spark, 200)
    models = cross_entropy.fit_models(df, col("doc_id") < 100)
    expected = cross_entropy.score(df.coalesce(1), models).orderBy("doc_id").collect()
    steps.clear()
    actual = cross_entropy.score(df, models, hot_grams=0).orderBy("doc_id").collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row), abs=1e-9) for row in expected
    ]
    assert (
        max(step.shuffled_bytes for step in steps)
        < sum(step.shuffled_bytes for step in steps) / 3
    )
    assert not any("EvalPython" in step.plan for step in steps)


def test_rare_word_join_is_batched_and_intermediate_files_are_deleted(spark, steps):
    df = make_random_documents(spark, 2_000)
    with session_settings(spark, {BROADCAST_BYTES[0]: "200"}):
        models = cross_entropy.fit_models(df, lit(True), hot_words=100)
        join_bytes = [
            step.shuffled_bytes
            for step in steps
            if "rare_words" in step.plan and "MapInArrow" in step.plan
        ]
        scored_df = cross_entropy.score(df.coalesce(1), models)
    assert max(join_bytes) < sum(join_bytes) / 3
    result_files = {
        file
        for result_df in (models.vocabulary.rare, models.losses, scored_df)
        for file in result_df.inputFiles()
    }
    assert {step.file for step in steps if exists(spark, step.file)} <= result_files
    assert [row.n_tokens for row in scored_df.collect()] == [201] * 200


def test_word_index_does_not_allocate_python_object_per_short_word():
    words = pa.array([f"w{i**2}" for i in range(100_000)])
    index = cross_entropy.WordIndex(words)
    blocks_before = sys.getallocatedblocks()
    assert np.array_equal(index.places(words), np.arange(len(words)))
    assert sys.getallocatedblocks() - blocks_before < len(words) / 20


def test_word_index_distinguishes_words_by_every_byte_and_length():
    # Synthetic words of varying length that differ by one character (including NUL) at each position.
    pad_lengths = [(left, right) for left in range(19) for right in range(19)]
    words = sorted(
        {
            "a" * left + char + "a" * right
            for left, right in pad_lengths
            for char in "ab\0é語"
        }
    )
    for vocabulary in ([], words[::2], words[1::2], words):
        index, positions = cross_entropy.WordIndex(
            pa.array(vocabulary, pa.string())
        ), dict(zip(vocabulary, range(len(vocabulary))))
        for lookup_words in (
            pa.array(words),
            pa.array(words)[5:],
            pa.array([], pa.string()),
        ):
            assert index.places(lookup_words).tolist() == [
                positions.get(word, -1) for word in lookup_words.to_pylist()
            ]


def test_word_index_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(cross_entropy, "_ODD_FACTOR", np.uint64(0))
    index = cross_entropy.WordIndex(pa.array(["one", "two", "three"]))
    assert index.places(
        pa.array(["two", "six", "one", "seven", "three", "four"])
    ).tolist() == [1, -1, 0, -1, 2, -1]


@pytest.mark.parametrize(
    "keys",
    [cross_entropy.PackedKeys(21), cross_entropy.WideKeys()],
    ids=["packed", "wide"],
)
def test_ngram_counts_are_exact_up_to_max_key(keys):
    rng = np.random.default_rng(0)
    ngrams = keys.of_grams(list(rng.choice([1, 2, 300, 2**20, 2**21 - 1], (3, 400))))
    groups = rng.integers(3, size=len(ngrams))
    masks = [groups < 2, groups > 0]
    distinct, counts = keys.tally(ngrams, masks)
    assert distinct.to_pylist() == sorted(set(ngrams.to_pylist()))
    expected = [Counter(ngrams.filter(mask).to_pylist()) for mask in masks]
    assert counts.tolist() == [
        [counter[ngram] for ngram in distinct.to_pylist()] for counter in expected
    ]


def test_arrow_input_batch_size_is_bounded(spark, monkeypatch):
    df = spark.range(2_000, numPartitions=1).select(col("id").alias("doc_id"))
    df = df.withColumn("text", lpad("doc_id", 10_000, "x"))
    map_in_arrow = type(df).mapInArrow

    def check_batch_size(batch):
        assert batch.nbytes < 3 * SLICE_BYTES
        return batch

    def map_with_size_check(input_df, func, schema):
        return map_in_arrow(
            input_df.coalesce(1),
            lambda batches: func(map(check_batch_size, batches)),
            schema,
        )

    monkeypatch.setattr(type(df), "mapInArrow", map_with_size_check)
    scored_df = cross_entropy.score(df, cross_entropy.fit_models(df, lit(True)))
    assert [row.n_tokens for row in scored_df.collect()] == [2] * 2_000
