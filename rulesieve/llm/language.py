"""Language identification with a byte-level bidirectional recurrent network (based on Kocmi and Bojar, 2017).

Each text is split into consecutive windows, so batch size is independent of text length. The network classifies
every byte, and document probabilities are the mean of the per-byte probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    greatest,
    length,
    lit,
    substring,
    when,
)

from rulesieve.functions.literals import literal_array
from rulesieve.llm.batches import concat_ranges, iter_text_slices, get_utf8_buffers
from rulesieve.llm.frames import (
    join_lookup_null_safe,
    uniform,
    unnest_input_columns,
    nest_input_columns,
)
from rulesieve.llm.gru import BidirectionalGRU, train
from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.storage import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 64

_LETTER = r"\p{L}"
_TRAINING_BATCH_SIZE = 64
_INFERENCE_BATCH_SIZE = 2_048


class LanguageModel(NamedTuple):
    """A language classifier. ``familiar`` marks ASCII and bytes seen in training; others (new scripts) score zero."""

    languages: list[str]
    network: BidirectionalGRU
    familiar: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes. Empty texts get zeros."""
        data, offsets = get_utf8_buffers(texts)
        window_counts = (np.diff(offsets) + WINDOW_BYTES - 1) // WINDOW_BYTES
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows, valid = _build_padded_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            byte_probs = (
                self.network.label(windows)
                * (valid & self.familiar[windows]).T[:, None, :]
            )
            np.add.at(sums, text_indices[batch], byte_probs.sum(axis=0).T)
        return sums / np.maximum(np.diff(offsets), 1)[:, None]


def fit_language_model(
    labelled: DataFrame,
    max_documents: int = 4_000,
    excerpt_chars: int = 2_000,
    units: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a stratified sample of at most ``max_documents``, with an equal quota per language where enough
    documents exist. Each document contributes at most ``excerpt_chars`` from a pseudo-random offset. The
    sample depends only on the texts and the seed. More languages need more ``units`` and ``steps``.
    """
    rows = labelled.select(col("lang").cast("string").alias("lang"), "text").filter(
        "lang IS NOT NULL"
    )
    counts = materialize(rows.groupBy("lang").agg(count("*").alias("documents")))
    quota = max_documents / max(counts.count(), 1)
    sample_rank = (uniform(seed, "text") * col("documents")).alias("turn")
    start = uniform(seed + 1, "text") * greatest(length("text") - excerpt_chars, lit(0))
    excerpt = substring("text", start.cast("int") + 1, excerpt_chars).alias("excerpt")
    sampled_rows = join_lookup_null_safe(rows, counts, ["lang"]).filter(
        (sample_rank < quota) & col("text").rlike(_LETTER)
    )
    # Duplicate texts are always sampled together, so deduplicate to count them once.
    sample = (
        sampled_rows.select(sample_rank, "lang", excerpt)
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_documents)
        .toArrow()
    )

    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = BidirectionalGRU.random(units, len(languages), rng)
    data, offsets = get_utf8_buffers(sample["excerpt"].combine_chunks())

    def sample_batch() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        indices = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        ends = offsets[indices + 1]
        starts = rng.integers(
            offsets[indices], np.maximum(ends - WINDOW_BYTES // 4, offsets[indices] + 1)
        )
        return *_build_padded_windows(data, starts, ends), labels[indices]

    if len(languages) > 1:
        train(network, sample_batch, steps)
    return LanguageModel(
        list(languages),
        network,
        (np.bincount(data, minlength=256) > 0) | (np.arange(256) < 128),
    )


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its mean-pooled probability ``score``, using the full ``text`` as the only input.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model had
    no training data. Ties resolve to the language that sorts first.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = np.concatenate(
            [model.probabilities(texts[span]) for span in iter_text_slices(texts)]
        )
        return pa.StructArray.from_arrays(
            [probs.argmax(axis=1), probs.max(axis=1).clip(0, 1)], ["number", "score"]
        )

    # Marked as non-deterministic only to stop the optimiser from re-evaluating the UDF in downstream filters.
    prediction = arrow_udf(
        predict_batch, "number bigint, score double"
    ).asNondeterministic()("text")
    rows = nest_input_columns(documents, lang_pred=lit(UNDETERMINED), score=lit(0.0))
    if model.languages:
        has_letter = col("row.text").rlike(_LETTER)
        language = literal_array(model.languages)[col("guess.number")]
        rows = nest_input_columns(documents, guess=prediction).select(
            "row",
            when(has_letter, language).otherwise(UNDETERMINED).alias("lang_pred"),
            when(has_letter, col("guess.score")).otherwise(0.0).alias("score"),
        )
    return unnest_input_columns(rows, "lang_pred", "score")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose text scores at least ``min_score`` for one of the model's languages."""
    predictions = predict_language(
        nest_input_columns(ensure_parallelism(documents), text=col("text")), model
    )
    return unnest_input_columns(
        predictions.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte windows padded with spaces past the end of each text, and a mask of the non-padding bytes."""
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    valid = positions < ends[:, None]
    return np.where(valid, data.take(positions, mode="clip"), ord(" ")), valid
