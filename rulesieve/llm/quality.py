"""Quality filters with adaptive thresholds per language and source.

Four signals are summarised per language and source in quantile sketches, which can be merged across tasks,
groups and incremental loads of a corpus. A document fails a rule if its signal lies beyond its group's Tukey
outer fence. Unlike a fixed percentile cutoff, a fence removes nothing from a group without outliers.
Results are deterministic for a given corpus, regardless of partitioning.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from rulesieve.llm import quantiles
from rulesieve.llm.batches import factorize, split_words, iter_text_slices
from rulesieve.llm.frames import (
    join_lookup_null_safe,
    unnest_input_columns,
    nest_input_columns,
)
from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.storage import materialize

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TAIL_QUANTILE = 0.95


class Signal(NamedTuple):
    """A ratio of two counts. Both quartiles are often 0, so ``default_spread`` is a fallback interquartile range."""

    name: str
    count: str
    per: str
    default_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("repetition", "n_repeat_words", "n_words", 0.15),
)


def with_quality_counts(documents: DataFrame) -> DataFrame:
    """Add exact ``COUNT_COLUMNS`` for each full ``text``, and ``base_failed`` if it is too short or too repetitive.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and a duplicate line is one equal to
    an earlier line. ``n_repeat_words`` counts the words covered by word trigrams that occur more than once.
    Null or empty texts get zero counts and fail the base rules.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    # Marked as non-deterministic only to stop the optimiser from re-evaluating the UDF in downstream filters.
    counts = arrow_udf(_compute_counts, schema).asNondeterministic()("text")
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    with_counts = nest_input_columns(documents, counts=counts).select("row", "counts.*")
    failed = (col("n_words") < MIN_WORDS) | repetitive
    return unnest_input_columns(
        with_counts.withColumn("base_failed", failed), *COUNT_COLUMNS, "base_failed"
    )


def build_signal_sketches(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and ``signal`` from the documents that pass the base rules.

    The result can be persisted, and a union of several results is equivalent to sketching their combined input.
    """
    signals = (
        struct(lit(signal.name).alias("signal"), signal.value.alias("value"))
        for signal in SIGNALS
    )
    values = metrics.filter(~col("base_failed")).select(
        *GROUP_COLUMNS, inline(array(*signals))
    )
    return quantiles.build_sketch(values, [*GROUP_COLUMNS, "signal"], col("value"))


def thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Compute ``limits`` per language and source, ``iqr_multiplier`` interquartile ranges (IQR) beyond the quartiles.

    The IQR is floored at the smaller of the signal's default spread and the ``TAIL_QUANTILE`` quantile of the
    group's non-zero values. A group's tail can therefore narrow its fence, but outliers in it cannot widen it.

    Groups with fewer than ``min_documents`` fall back to their language's limits, and languages below that
    minimum fall back to the corpus-wide limits.
    """
    merged = materialize(
        quantiles.merge(sketches, [*GROUP_COLUMNS, "signal"])
    ).withColumn("corpus", lit("all"))

    def build_fence(signal: Signal) -> Column:
        is_signal = col("signal") == signal.name
        q1, q3, tail = (
            F.max(when(is_signal, col(name))) for name in ("first", "third", "tail")
        )
        margin = iqr_multiplier * greatest(
            q3 - q1, least(tail, lit(signal.default_spread))
        )
        low = q1 - margin if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    def compute_limits(name: str, min_count: int, *keys: str) -> DataFrame:
        quartiles = quantiles.estimate_quantiles(
            merged, [*keys, "signal"], first=0.25, third=0.75
        )
        tails = quantiles.estimate_quantiles(
            merged.filter("bucket IS NOT NULL"), [*keys, "signal"], tail=TAIL_QUANTILE
        )
        estimates = quartiles.unionByName(tails, allowMissingColumns=True)
        limits = when(F.max("count") >= min_count, struct(*map(build_fence, SIGNALS)))
        return materialize(estimates.groupBy(*keys).agg(limits.alias(name)))

    levels = compute_limits("own", min_documents, "corpus", *GROUP_COLUMNS)
    levels = join_lookup_null_safe(
        levels, compute_limits("of_language", min_documents, "lang"), ["lang"]
    )
    levels = join_lookup_null_safe(
        levels, compute_limits("of_corpus", 1, "corpus"), ["corpus"]
    )
    return materialize(
        levels.select(
            *GROUP_COLUMNS, coalesce("own", "of_language", "of_corpus").alias("limits")
        )
    )


def apply_thresholds(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``failed_rules``, a comma-separated list of the signals outside their limits, and the ``kept`` flag.

    Limits are inclusive. The join on language and source is null-safe. Groups without limits are checked
    against the base rules only.
    """
    required_columns = {
        name: col(name) for name in (*GROUP_COLUMNS, *COUNT_COLUMNS, "base_failed")
    }
    joined = join_lookup_null_safe(
        nest_input_columns(metrics, **required_columns), limits, GROUP_COLUMNS
    )
    failures = []
    for signal in SIGNALS:
        bounds = col("limits")[signal.name]
        failures.append(
            when(~signal.value.between(bounds["low"], bounds["high"]), signal.name)
        )
    evaluated = joined.withColumn("failed_rules", concat_ws(",", *failures))
    passed = ~col("base_failed") & (col("failed_rules") == "")
    return unnest_input_columns(
        evaluated.withColumn("kept", passed), "failed_rules", "kept"
    )


def quality_report(documents: DataFrame, **settings: float) -> DataFrame:
    """Return the ``doc_id``, quality counts and pass/fail result of every row, scanning the texts once.

    Duplicate rows are counted and returned separately. ``settings`` are passed to :func:`thresholds`.
    """
    metrics = materialize(
        with_quality_counts(
            ensure_parallelism(documents.select("doc_id", *GROUP_COLUMNS, "text"))
        ).drop("text")
    )
    return apply_thresholds(
        metrics, thresholds(build_signal_sketches(metrics), **settings)
    )


def drop_low_quality(documents: DataFrame, **settings: float) -> DataFrame:
    """Return the unmodified rows that pass :func:`quality_report`. Texts are scanned twice to avoid shuffling them."""
    metrics = with_quality_counts(
        nest_input_columns(
            ensure_parallelism(documents),
            **{name: col(name) for name in (*GROUP_COLUMNS, "text")},
        )
    )
    return unnest_input_columns(
        apply_thresholds(
            metrics, thresholds(build_signal_sketches(metrics), **settings)
        ).filter("kept")
    )


def _compute_counts(texts: pa.Array) -> pa.Array:
    slice_counts = [
        _count_slice(texts[span].fill_null("")) for span in iter_text_slices(texts)
    ]
    return pa.StructArray.from_arrays(
        list(np.concatenate(slice_counts, axis=1)), COUNT_COLUMNS
    )


def _count_slice(texts: pa.Array) -> np.ndarray:
    def count_per_text(
        text_indices: np.ndarray, weights: pa.Array | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts))

    words, word_text_indices = split_words(texts)
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_lines = np.unique(
        factorize(lines.flatten().filter(has_word)) * len(texts) + line_text_indices
    )
    counts = [
        count_per_text(word_text_indices),
        count_per_text(word_text_indices, pc.utf8_length(words)),
        pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
        count_per_text(line_text_indices),
        count_per_text(line_text_indices) - count_per_text(distinct_lines % len(texts)),
        count_per_text(
            word_text_indices[_in_repeated_window(factorize(words), word_text_indices)]
        ),
    ]
    return np.array(counts, np.int64)


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = text_indices[starts]
    for offset in range(3):
        # A trigram whose prefix is unique in its text cannot repeat, so each iteration prunes the candidates.
        ngram_ids = factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])
        repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    covered = np.zeros(len(word_ids), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return covered
