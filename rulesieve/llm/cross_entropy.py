"""Scoring documents by cross-entropy difference (Moore and Lewis, 2010).

The target and background models share the same vocabulary, order and smoothing (interpolated absolute
discounting), so their per-token losses are comparable. They are also matched in size, without sampling:
the larger corpus is discounted as if its counts were scaled down to the smaller. A low score indicates a
document that is more similar to the target than to the overall corpus.

Each model is stored as one additive loss per n-gram, which combines the n-gram's gain over its backoff
estimate with its backoff cost as a context. The loss of a text is then simply the sum over its
n-grams of all orders, and n-grams missing from the table contribute zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property, reduce
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    floor,
    greatest,
    inline,
    length,
    lit,
    log,
    log1p,
    log2,
    lpad,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    shiftright,
    struct,
    substring,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from rulesieve.llm.batches import (
    SMALL_BATCH_CONF,
    lengths_to_offsets,
    split_words,
    iter_text_slices,
    get_utf8_buffers,
)
from rulesieve.operators.distribution import (
    LookupSize,
    ensure_parallelism,
    is_underpartitioned,
    lookup_join,
    get_shuffle_partitions,
)
from rulesieve.session import session_settings
from rulesieve.storage import materialize, release_materialized

MODELS = ("target", "background")

# Word IDs start at 1, so n-grams of different orders never have the same key.
_UNKNOWN, _BOUNDARY, _FIRST_WORD = 1, 2, 3
_STEPS_PER_DOUBLING, _BANDS_PER_STEP = 8, 64
_BYTES_PER_HOT_WORD = 32
_BUCKETS_PER_TASK = 16
# A prime modulus makes the bucket (the ``lane`` column) depend on every word in a key, for any number of buckets.
_BUCKET_PRIME = 1_000_003
_PARTIAL_AGG_BYTES = 16 * 1024 * 1024
_NUM_CHUNKS = 4
_SHORT_WORD_BYTES = 15
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows with the same n-gram share a bucket, so once partitioned by bucket, a join on both keys needs no further shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class PackedKeys(NamedTuple):
    """Encodes each n-gram as a single integer, using ``bits`` bits per word ID."""

    bits: int
    sql_type = "bigint"

    def of_grams(self, word_ids: list[np.ndarray]) -> pa.Array:
        return pa.array(reduce(lambda acc, ids: acc << self.bits | ids, word_ids))

    def of_word(self, number: Column) -> Column:
        return number

    def has_order(self, gram: Column, words: int) -> Column:
        return gram.between(1 << self.bits * (words - 1), (1 << self.bits * words) - 1)

    def context(self, gram: Column) -> Column:
        return shiftright(gram, self.bits)

    def suffix(self, gram: Column, words: int) -> Column:
        return gram % (1 << self.bits * words)

    def tally(
        self, ngrams: pa.Array, masks: list[np.ndarray]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the sorted distinct n-grams and their counts under each of two ``masks``. Each must be in at least one."""
        # The sign bit is unused, so the mask index fits into the key and a single integer sort covers both masks.
        keys = np.concatenate([ngrams.to_numpy()[mask] for mask in masks]).view(
            np.uint64
        )
        keys <<= 1
        keys[np.count_nonzero(masks[0]) :] |= 1
        keys.sort()
        is_second = keys.astype(np.uint8) & 1
        keys >>= 1
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = [
            np.add.reduceat(mask, starts, dtype=np.int32)
            for mask in (1 - is_second, is_second)
        ]
        return pa.array(keys[starts].view(np.int64)), np.array(counts)

    def lanes_of(self, ngrams: pa.Array, num_buckets: int) -> np.ndarray:
        return ngrams.to_numpy() % _BUCKET_PRIME % num_buckets

    def lane(self, gram: Column, num_buckets: int) -> Column:
        return (gram % _BUCKET_PRIME % num_buckets).cast("int")


class WideKeys:
    """Encodes n-grams that do not fit in a single integer as binary keys, using eight bytes per word ID."""

    sql_type = "binary"

    def of_grams(self, word_ids: list[np.ndarray]) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.column_stack(word_ids).astype(">i8").tobytes()),
        ]
        return pa.Array.from_buffers(
            pa.binary(8 * len(word_ids)), len(word_ids[0]), buffers
        ).cast(pa.binary())

    def of_word(self, number: Column) -> Column:
        return unhex(lpad(F.hex(number), 16, "0"))

    def has_order(self, gram: Column, words: int) -> Column:
        return length(gram) == 8 * words

    def context(self, gram: Column) -> Column:
        return substring(gram, 1, length(gram) - 8)

    def suffix(self, gram: Column, words: int) -> Column:
        return substring(gram, -8 * words, 8 * words)

    def tally(
        self, ngrams: pa.Array, masks: list[np.ndarray]
    ) -> tuple[pa.Array, np.ndarray]:
        encoded = pc.dictionary_encode(ngrams)
        sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
        counts = [
            np.bincount(encoded.indices.filter(mask), minlength=len(sort_order))[
                sort_order
            ]
            for mask in masks
        ]
        return encoded.dictionary.take(sort_order), np.array(counts, np.int32)

    def lanes_of(self, ngrams: pa.Array, num_buckets: int) -> np.ndarray:
        return (
            np.fromiter(map(crc32, ngrams.to_numpy(zero_copy_only=False)), np.int64)
            % num_buckets
        )

    def lane(self, gram: Column, num_buckets: int) -> Column:
        return (F.crc32(gram) % num_buckets).cast("int")


class WordIndex:
    """A lookup of distinct words, serialized as one array. Each worker builds the index once and reuses it.

    Most words are short and are looked up by integer code. Only long words, and those whose code collides
    with another word's, are converted to Python objects.
    """

    def __init__(self, words: pa.Array) -> None:
        self.words = words

    def __len__(self) -> int:
        return len(self.words)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return the position of each word in the index, or -1 if it is not found."""
        index, known_prefixes, known_positions = self._by_code
        codes, prefixes, is_short = _encode_words(words)
        matches = index.get_indexer(codes)
        positions = known_positions[matches]
        fallback_indices = np.flatnonzero(
            ~is_short | (matches >= 0) & (known_prefixes[matches] != prefixes)
        )
        positions[fallback_indices] = self._other_places(words.take(fallback_indices))
        return positions

    def _other_places(self, words: pa.Array) -> np.ndarray:
        index, positions = self._by_bytes
        encoded = pc.dictionary_encode(words)
        return positions[index.get_indexer(_to_object_array(encoded.dictionary))][
            encoded.indices.to_numpy()
        ]

    @cached_property
    def _by_code(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """The codes, prefixes and positions of short words. A trailing sentinel prefix and position handle misses."""
        codes, prefixes, is_short = _encode_words(self.words)
        positions = np.flatnonzero(is_short)[~pd.Index(codes[is_short]).duplicated()]
        return (
            pd.Index(codes[positions]),
            np.pad(prefixes[positions], (0, 1)),
            np.append(positions, -1),
        )

    @cached_property
    def _by_bytes(self) -> tuple[pd.Index, np.ndarray]:
        *_, encoded_positions = self._by_code
        positions = np.delete(np.arange(len(self)), encoded_positions[:-1])
        return pd.Index(_to_object_array(self.words.take(positions))), np.append(
            positions, -1
        )


class LossTable:
    """Distinct n-grams with their loss under each of ``MODELS``. Each worker indexes them once for all its tasks."""

    def __init__(self, table: pa.Table) -> None:
        # Sorting keeps the losses of frequent words contiguous, which improves CPU cache locality.
        table = table.sort_by("gram")
        self.grams = table["gram"].combine_chunks()
        self.losses = [np.append(table[name], 0.0) for name in MODELS]

    def places(self, ngrams: pa.Array) -> np.ndarray:
        """Return the position of each n-gram in ``losses``. Missing n-grams get -1, which points to a zero loss."""
        return self._index.get_indexer(ngrams.to_numpy(zero_copy_only=False))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.grams.to_numpy(zero_copy_only=False))


class Vocabulary(NamedTuple):
    """The ``size`` lowercased words shared by both models.

    IDs of ``frequent`` words follow their position. Any others are in ``rare``, a table of ``word`` and ``number`` (its ID).
    """

    frequent: Broadcast[WordIndex]
    rare: DataFrame | None
    size: int
    keys: PackedKeys | WideKeys

    @contextmanager
    def rare_words_of(self, texts: DataFrame) -> Iterator[DataFrame | None]:
        """Yield a temporary lookup of ``rare_words`` and their IDs per ``text_hash``, or None if all words are broadcast."""
        if self.rare is None:
            yield None
            return
        frequent = self.frequent

        def extract_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[span]
                for batch in batches
                for span in iter_text_slices(batch["text"])
            ):
                words, row_indices = split_words(pc.utf8_lower(rows["text"]))
                missing = frequent.value.places(words) < 0
                candidates = pa.table(
                    {
                        "text_hash": rows["text_hash"].take(row_indices[missing]),
                        "word": words.filter(missing),
                    }
                )
                yield from candidates.group_by(
                    candidates.column_names, use_threads=False
                ).aggregate([]).to_batches()

        # Hash collisions are harmless: colliding texts only get extra entries that they never look up.
        hashed_df = texts.select(xxhash64("text").alias("text_hash"), "text")
        candidates_df = hashed_df.mapInArrow(
            extract_candidates, "text_hash bigint, word string"
        )
        entries = collect_set(struct("word", "number")).alias("rare_words")
        with session_settings(
            texts.sparkSession, _SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF
        ):
            candidates_df = materialize(candidates_df)
            rare_words_df = materialize(
                lookup_join(candidates_df, self.rare, ["word"])
                .groupBy("text_hash")
                .agg(entries)
            )
        release_materialized(candidates_df)
        yield rare_words_df
        release_materialized(rare_words_df)


class ModelPair(NamedTuple):
    """Both models. ``losses`` holds each ``gram``, its relative frequency ``share``, and its loss under each of ``MODELS``."""

    vocabulary: Vocabulary
    order: int
    losses: DataFrame


def fit_models(
    texts: DataFrame,
    in_target: Column,
    in_background: Column | bool = True,
    order: int = 2,
    discount: float = 1.0,
    hot_words: int = 1_000_000,
) -> ModelPair:
    """Fit each n-gram model on the full ``text`` of the rows matching its condition. A null condition counts as false.

    The vocabulary is every word that occurs at least twice in the target; all others map to one unknown token. With
    the default ``discount``, an n-gram seen once has no probability mass of its own, so a document is not rewarded
    for n-grams unique to it. Duplicate rows are counted each time. A model with no training text is uniform.

    Up to ``hot_words`` of the most frequent words are broadcast, fewer if they are long. The rest are
    joined to the texts that contain them. This does not affect the scores.
    """
    if not 0 < discount <= 1 or order < 1:
        raise ValueError("discount must lie in (0, 1], and order must be positive")
    flags = (
        lit(flag).eqNullSafe(True).alias(name)
        for name, flag in zip(MODELS, (in_target, in_background))
    )
    train_df = texts.select(make_valid_utf8("text").alias("text"), *flags).where(
        "target OR background"
    )
    with session_settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF):
        vocabulary = _build_vocabulary(train_df.where("target"), order, hot_words)
        counts = _count_and_prune_ngrams(train_df, vocabulary, order, discount)
        losses = _compute_losses(counts, vocabulary, order, discount)
    release_materialized(counts)
    return ModelPair(vocabulary, order, losses)


def score(
    documents: DataFrame, models: ModelPair, hot_grams: int = 1_000_000
) -> DataFrame:
    """Return ``n_tokens``, both models' losses in nats per token, and their difference ``score`` for each ``doc_id``.

    The end of a text counts as a token, so a null or empty text has one. Rows with the same ID, including
    a null ID, are scored together. Other columns are ignored.

    Losses of the broadcast words and of up to ``hot_grams`` of the most frequent n-grams are summed map-side.
    The rest are shuffle-joined to the loss table, so that join has no hot keys. This does not affect the scores.
    Unless the input is small, it is scored in chunks so that only one chunk's shuffle files are on disk at a time.
    """
    vocabulary, order, losses = models
    frequent = vocabulary.frequent
    encoder = vocabulary.keys
    gram = col("gram")
    is_hot_word = encoder.has_order(gram, 1) & (
        gram < encoder.of_word(lit(_FIRST_WORD + len(frequent.value)))
    )
    is_hot = _most_frequent_condition(losses, "gram", hot_grams, lit(1)) | is_hot_word
    spark = documents.sparkSession
    texts = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    hot = spark.sparkContext.broadcast(
        LossTable(losses.where(is_hot).drop("share").toArrow())
    )
    chunks = _split_into_chunks(texts)
    chunk_losses = []
    num_buckets = max(
        get_shuffle_partitions(spark) // len(chunks),
        spark.sparkContext.defaultParallelism,
    )
    cold_df = losses.where(~is_hot).select(
        "gram", *MODELS, encoder.lane(gram, num_buckets).alias("lane")
    )
    cold_df = (
        cold_df.repartitionById(num_buckets, "lane")
        .sortWithinPartitions("gram", "lane")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Populate the cache so the planner knows its partitioning and ordering, and no chunk shuffles or sorts it again.
        cold_df.count()
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF | SMALL_BATCH_CONF):
            for chunk in chunks:
                with vocabulary.rare_words_of(chunk) as rare_words_df, session_settings(
                    spark, _COPARTITIONED_JOIN_CONF
                ):
                    enriched_df = _with_rare_words(chunk, rare_words_df)
                    chunk_losses.append(
                        materialize(
                            _sum_document_losses(
                                enriched_df, models, hot, cold_df, num_buckets
                            )
                        )
                    )
    finally:
        cold_df.unpersist()
    num_tokens = F.sum("tokens")
    means = ((F.sum(name) / num_tokens).alias(f"{name}_loss") for name in MODELS)
    scored_df = (
        reduce(DataFrame.union, chunk_losses)
        .groupBy("doc_id")
        .agg(num_tokens.cast("bigint").alias("n_tokens"), *means)
    )
    scored_df = materialize(
        scored_df.withColumn("score", col("target_loss") - col("background_loss"))
    )
    release_materialized(*chunk_losses)
    return scored_df


def _chunk_id(key: Column | str) -> Column:
    """Hash ``key`` to a chunk. The salt keeps the chunk independent of the key's bucket and shuffle partition."""
    return pmod(xxhash64(key, lit("portion")), lit(_NUM_CHUNKS))


def _split_into_chunks(texts: DataFrame) -> list[DataFrame]:
    """Split rows into chunks by ``doc_id``, or return a single chunk if the input is too small to use all cores."""
    if is_underpartitioned(texts):
        return [ensure_parallelism(texts)]
    return [
        texts.where(_chunk_id("doc_id") == chunk_index)
        for chunk_index in range(_NUM_CHUNKS)
    ]


def _with_rare_words(texts: DataFrame, rare_words_df: DataFrame | None) -> DataFrame:
    if rare_words_df is None:
        return texts
    hashed_df = texts.withColumn("text_hash", xxhash64("text"))
    return lookup_join(hashed_df, rare_words_df, ["text_hash"], "left").drop(
        "text_hash"
    )


def _sum_document_losses(
    texts: DataFrame,
    models: ModelPair,
    hot: Broadcast[LossTable],
    table: DataFrame,
    num_buckets: int,
) -> DataFrame:
    """Sum ``tokens`` and each model's loss per ``doc_id``. ``table`` holds the losses not in ``hot``, partitioned by bucket."""
    frequent = models.vocabulary.frequent
    encoder = models.vocabulary.keys
    order = models.order
    sum_cols = ["tokens", *(f"hot_{name}" for name in MODELS)]

    def sum_hot_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span] for batch in batches for span in iter_text_slices(batch["text"])
        ):
            sums = np.zeros((len(sum_cols), len(rows)))
            for context_len, (ngrams, row_indices) in enumerate(
                _iter_ngrams(rows, frequent.value, encoder, order)
            ):
                positions = hot.value.places(ngrams)
                cold_indices = np.flatnonzero(positions < 0)
                if context_len == 0:
                    sums[0] = np.bincount(row_indices, minlength=len(rows))
                sums[1:] += [
                    np.bincount(row_indices, loss[positions], len(rows))
                    for loss in hot.value.losses
                ]
                cold_rows = {
                    "doc_id": rows["doc_id"].take(row_indices[cold_indices]),
                    "gram": ngrams.take(cold_indices),
                }
                cold_rows |= dict.fromkeys(sum_cols, pa.array([], pa.float64()))
                yield _pack_by_bucket(
                    encoder.lanes_of(cold_rows["gram"], num_buckets), cold_rows
                )
            # Emit partial sums with a null n-gram, so they go through the join unmatched and need no separate pass.
            sum_rows = {
                "doc_id": rows["doc_id"],
                "gram": ngrams[:0],
                **dict(zip(sum_cols, map(pa.array, sums), strict=True)),
            }
            yield _pack_by_bucket(rows["lane"].to_numpy(), sum_rows)

    dtypes = {
        "doc_id": dict(texts.dtypes)["doc_id"],
        "gram": encoder.sql_type,
        **dict.fromkeys(sum_cols, "double"),
    }
    shuffled_df = _shuffle_by_bucket(
        texts.withColumn("lane", pmod(xxhash64("doc_id"), lit(num_buckets))),
        sum_hot_losses,
        dtypes,
        num_buckets,
    )
    loss_cols = (coalesce(f"hot_{name}", name).alias(name) for name in MODELS)
    joined_df = shuffled_df.join(table.hint("merge"), ["gram", "lane"], "left").select(
        "doc_id", "tokens", *loss_cols
    )
    totals = (F.sum(name).alias(name) for name in ("tokens", *MODELS))
    return joined_df.dropna(subset=MODELS).groupBy("doc_id").agg(*totals)


def _pack_by_bucket(
    bucket_ids: np.ndarray, columns: Mapping[str, pa.Array]
) -> pa.RecordBatch:
    """Pack each column into arrays, with one row per bucket (``lane``). An empty column produces empty arrays."""
    sizes = np.bincount(bucket_ids)
    non_empty_buckets = np.flatnonzero(sizes)
    sort_order = pc.sort_indices(pa.array(bucket_ids))
    offsets = lengths_to_offsets(sizes[non_empty_buckets])
    packed = {"lane": non_empty_buckets.astype(np.int32)}
    for name, values in columns.items():
        list_args = (
            (offsets, values.take(sort_order))
            if len(values)
            else (np.zeros_like(offsets), values)
        )
        packed[name] = pa.ListArray.from_arrays(*list_args)
    return pa.record_batch(packed)


def _shuffle_by_bucket(
    texts: DataFrame, pack_fn: Callable, dtypes: Mapping[str, str], num_buckets: int
) -> DataFrame:
    """Apply ``pack_fn`` to the texts, repartition by bucket (``lane``), and explode the packed arrays into rows.

    Per-row shuffle overhead exceeds the size of an n-gram, so values are shuffled as arrays and unpacked afterwards.
    """
    schema = ", ".join(
        ["lane int", *(f"{name} array<{dtype}>" for name, dtype in dtypes.items())]
    )
    packed_df = texts.mapInArrow(pack_fn, schema).repartitionById(num_buckets, "lane")
    return packed_df.select("lane", inline(arrays_zip(*dtypes)))


def _most_frequent_condition(
    table: DataFrame, key: str, most: int, weight: Column
) -> Column:
    """Build a filter for the highest-``share`` rows up to a total ``weight`` of ``most``, from at most about 30,000 bands.

    Many rows tie at low counts, so each frequency step is split into bands by a hash of ``key``.
    """
    step = floor(_STEPS_PER_DOUBLING * log2("share"))
    band = step * _BANDS_PER_STEP + pmod(xxhash64(key), lit(_BANDS_PER_STEP))
    sizes = dict(
        sorted(
            table.where("share > 0").groupBy(band).agg(F.sum(weight)).collect(),
            reverse=True,
        )
    )
    top_bands = [
        band_id
        for band_id, total in zip(sizes, accumulate(sizes.values()), strict=True)
        if total <= most
    ]
    return (band >= top_bands[-1]).eqNullSafe(True) if top_bands else lit(False)


def _build_vocabulary(target: DataFrame, order: int, hot_words: int) -> Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][span]
            for batch in batches
            for span in iter_text_slices(batch["text"])
        ):
            yield pa.record_batch(
                split_words(pc.utf8_lower(texts))[0].value_counts().flatten(),
                ["word", "uses"],
            )

    spark = target.sparkSession
    partial_counts = target.select("text").mapInArrow(
        count_words, "word string, uses bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .where("uses >= 2")
    )
    vocab_size, total_count = counts.agg(
        F.count("*"), zeroifnull(F.sum("uses"))
    ).first()
    frequencies_df = counts.withColumn("share", col("uses") / max(total_count, 1))
    is_hot = _most_frequent_condition(
        frequencies_df,
        "word",
        hot_words,
        ceil(octet_length("word") / _BYTES_PER_HOT_WORD),
    )
    # Frequent words get the smallest IDs, which makes the keys compress well.
    hot_table = frequencies_df.where(is_hot).drop("share").toArrow()
    frequent = hot_table.sort_by([("uses", "descending"), ("word", "ascending")])[
        "word"
    ].combine_chunks()
    rare_df = None
    next_id = _FIRST_WORD + len(frequent)
    if len(frequent) < vocab_size:
        num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(spark)
        bucket = pmod(xxhash64("word"), lit(num_buckets))
        rank = (
            row_number().over(Window.partitionBy(bucket).orderBy("word")).cast("bigint")
            - 1
        )
        rare_df = materialize(
            frequencies_df.where(~is_hot).select(
                "word", (next_id + rank * num_buckets + bucket).alias("number")
            )
        )
        (next_id,) = rare_df.agg(F.max("number") + 1).first()
    release_materialized(counts)
    encoder = (
        PackedKeys(next_id.bit_length())
        if order * next_id.bit_length() <= 63
        else WideKeys()
    )
    return Vocabulary(
        spark.sparkContext.broadcast(WordIndex(frequent)), rare_df, vocab_size, encoder
    )


def _encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's integer code, its eight-byte prefix, and whether it is short.

    The code is a hash of the prefix plus the next seven bytes packed with the word's length. Two short words
    are therefore equal if and only if both their codes and their prefixes match.
    """
    data, offsets = get_utf8_buffers(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
    prefixes = uint64_windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    suffixes = (
        uint64_windows[8:][starts] & _PREFIX_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    )
    codes = (prefixes ^ prefixes >> 32) * _ODD_FACTOR + (
        suffixes << 8 | lengths.view(np.uint64)
    )
    return codes, prefixes, lengths <= _SHORT_WORD_BYTES


def _to_object_array(words: pa.Array) -> np.ndarray:
    return words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _lookup_word_indices(words: pa.Array, known_words: pa.Array) -> np.ndarray:
    """Return an index of each word in ``known_words``, which may contain duplicates, or -1 if it is not found."""
    encoded = pc.dictionary_encode(words)
    codes = pc.index_in(known_words, encoded.dictionary)
    positions = np.full(len(encoded.dictionary), -1)
    positions[codes.drop_null().to_numpy()] = np.flatnonzero(codes.is_valid())
    return positions[encoded.indices.to_numpy()]


def _iter_ngrams(
    rows: pa.RecordBatch,
    frequent: WordIndex,
    encoder: PackedKeys | WideKeys,
    order: int,
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the n-gram keys and their source row indices for each order. Each text starts and ends with a boundary token."""
    words, word_row_indices = split_words(pc.utf8_lower(rows["text"]))
    positions = frequent.places(words)
    word_ids = np.where(positions < 0, _UNKNOWN, positions + _FIRST_WORD)
    if "rare_words" in rows.column_names:
        rare_words, rare_ids = rows["rare_words"].flatten().flatten()
        word_ids[positions < 0] = np.append(rare_ids, _UNKNOWN)[
            _lookup_word_indices(words.filter(positions < 0), rare_words)
        ]
    tokens = np.full(len(words) + 2 * len(rows), _BOUNDARY)
    tokens[np.arange(len(words)) + 2 * word_row_indices + 1] = word_ids
    row_indices = np.repeat(
        np.arange(len(rows)), np.bincount(word_row_indices, minlength=len(rows)) + 2
    )
    is_predicted = row_indices[1:] == row_indices[:-1]
    yield encoder.of_grams([tokens[1:][is_predicted]]), row_indices[1:][is_predicted]
    for context_len in range(1, order):
        starts = np.flatnonzero(row_indices[context_len:] == row_indices[:-context_len])
        yield encoder.of_grams(
            [tokens[starts + offset] for offset in range(context_len + 1)]
        ), row_indices[starts]


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each has at least ``min_bytes``. The last may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            combined = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


def _count_and_prune_ngrams(
    train_df: DataFrame, vocabulary: Vocabulary, order: int, discount: float
) -> DataFrame:
    """Count n-grams per model, keeping all unigrams and any longer n-gram whose count exceeds ``discount`` in either."""
    keep_condition = vocabulary.keys.has_order(col("gram"), 1) | (
        greatest(*MODELS) > discount
    )
    chunk_counts = []
    with vocabulary.rare_words_of(train_df) as rare_words_df:
        if rare_words_df is None or LookupSize.of(rare_words_df).fits_broadcast(
            train_df.sparkSession
        ):
            return materialize(
                _count_ngrams(
                    _with_rare_words(train_df, rare_words_df), vocabulary, order
                ).where(keep_condition)
            )
        # Joining the texts to their rare words requires a shuffle. Materialize each chunk first to free
        # any upstream shuffle files.
        for chunk_index in range(_NUM_CHUNKS):
            texts = materialize(
                train_df.where(_chunk_id(xxhash64("text")) == chunk_index)
            )
            enriched_df = _with_rare_words(
                texts, rare_words_df.where(_chunk_id("text_hash") == chunk_index)
            )
            chunk_counts.append(
                materialize(_count_ngrams(enriched_df, vocabulary, order))
            )
            release_materialized(texts)
    merged_df = (
        reduce(DataFrame.union, chunk_counts)
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in MODELS))
    )
    counts = materialize(merged_df.where(keep_condition))
    release_materialized(*chunk_counts)
    return counts


def _count_ngrams(texts: DataFrame, vocabulary: Vocabulary, order: int) -> DataFrame:
    frequent = vocabulary.frequent
    encoder = vocabulary.keys
    num_buckets = get_shuffle_partitions(texts.sparkSession)

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span] for batch in batches for span in iter_text_slices(batch["text"])
        ):
            for ngrams, row_indices in _iter_ngrams(
                rows, frequent.value, encoder, order
            ):
                yield pa.record_batch(
                    [ngrams, *(np.asarray(rows[name])[row_indices] for name in MODELS)],
                    list(dtypes),
                )

    def aggregate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, counts = encoder.tally(
            batch["gram"], [np.asarray(batch[name]) for name in MODELS]
        )
        # Sorting gives long runs of equal counts and adjacent keys with shared prefixes, so the packed arrays compress well.
        # Clipping each count to one byte is enough for that, and allows a linear-time radix sort.
        sort_order = np.lexsort(np.minimum(counts[::-1], 255).astype(np.uint8))
        aggregated = pa.record_batch([ngrams, *counts], list(dtypes)).take(sort_order)
        return _pack_by_bucket(
            encoder.lanes_of(aggregated["gram"], num_buckets),
            {name: aggregated[name] for name in dtypes},
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(
            aggregate_batch,
            _coalesce_batches(iter_occurrences(batches), _PARTIAL_AGG_BYTES),
        )
        pa.default_memory_pool().release_unused()

    dtypes = {"gram": encoder.sql_type, **dict.fromkeys(MODELS, "int")}
    partial_counts = _shuffle_by_bucket(texts, aggregate_partition, dtypes, num_buckets)
    return (
        partial_counts.groupBy("gram", "lane")
        .agg(*(F.sum(name).alias(name) for name in MODELS))
        .drop("lane")
    )


def _compute_losses(
    counts: DataFrame, vocabulary: Vocabulary, order: int, discount: float
) -> DataFrame:
    """Compute additive losses for all orders. ``p_`` columns are probabilities; ``own_`` columns are losses without backoff."""
    gram, encoder = col("gram"), vocabulary.keys

    def filter_by_order(words: int) -> DataFrame:
        return counts.where(encoder.has_order(gram, words))

    totals = (
        filter_by_order(1)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in MODELS))
        .first()
    )
    share = ((col("target") + col("background")) / max(sum(totals), 1)).alias("share")
    min_total = min(filter(None, totals), default=1)
    discounts = {name: discount * max(totals[name] / min_total, 1.0) for name in MODELS}
    num_symbols = vocabulary.size + _FIRST_WORD - 1
    # Every vocabulary word has a count, but the unknown and boundary tokens may not.
    special_tokens_df = counts.sparkSession.range(_UNKNOWN, _FIRST_WORD).select(
        encoder.of_word(col("id")).alias("gram")
    )
    order_df = special_tokens_df.join(filter_by_order(1), "gram", "full").fillna(0)
    order_df = order_df.withColumns(
        {f"p_{name}": (col(name) + 1) / (totals[name] + num_symbols) for name in MODELS}
    )
    order_df = order_df.withColumns(
        {f"own_{name}": -log(f"p_{name}") for name in MODELS}
    )

    discounted = {name: col(name) - discounts[name] for name in MODELS}
    materialized_dfs, loss_dfs = [], []
    for n in range(2, order + 1):
        # An n-gram discounted to zero in both models has a loss of exactly zero, so it can be pruned.
        retained_df = filter_by_order(n).where(greatest(*discounted.values()) > 0)
        # A context's count equals the total count of its continuations, so its backoff mass is its own count minus
        # the discounted counts of its retained n-grams. Pruned n-grams, the majority, contribute their full count.
        agg_exprs, backoff_weights = [], {}
        for name in MODELS:
            is_retained = discounted[name] > 0
            retained_count = F.sum(when(is_retained, col(name)))
            agg_exprs += [
                retained_count.alias(f"uses_{name}"),
                count_if(is_retained).alias(f"grams_{name}"),
            ]
            pruned_count = col(name) - zeroifnull(f"uses_{name}")
            backoff_mass = pruned_count + discounts[name] * zeroifnull(f"grams_{name}")
            backoff_weights[f"spared_{name}"] = coalesce(
                try_divide(backoff_mass, name), lit(1.0)
            )
        continuations_df = retained_df.groupBy(
            encoder.context(gram).alias("context")
        ).agg(*agg_exprs)
        order_df = materialize(
            order_df.join(continuations_df, gram == col("context"), "left").withColumns(
                backoff_weights
            )
        )
        materialized_dfs.append(order_df)
        losses_with_backoff = (
            (col(f"own_{name}") - log(f"spared_{name}")).alias(name) for name in MODELS
        )
        loss_dfs.append(order_df.select("gram", share, *losses_with_backoff))

        context_counts = (col(name).alias(f"after_{name}") for name in MODELS)
        contexts_df = order_df.where("context IS NOT NULL").select(
            "context", *context_counts, *backoff_weights
        )
        lower_order_df = order_df.select(
            gram.alias("suffix"),
            *(col(f"p_{name}").alias(f"lower_{name}") for name in MODELS),
        )
        order_df = lookup_join(
            retained_df.withColumn("suffix", encoder.suffix(gram, n - 1)),
            lower_order_df,
            ["suffix"],
        )
        order_df = lookup_join(
            order_df.withColumn("context", encoder.context(gram)),
            contexts_df,
            ["context"],
        )
        derived_cols = []
        for name in MODELS:
            p_backoff = col(f"spared_{name}") * col(f"lower_{name}")
            p_observed = when(
                discounted[name] > 0, discounted[name] / col(f"after_{name}")
            ).otherwise(0.0)
            derived_cols += [
                (p_observed + p_backoff).alias(f"p_{name}"),
                (-log1p(p_observed / p_backoff)).alias(f"own_{name}"),
            ]
        order_df = order_df.select("gram", *MODELS, *derived_cols)
    loss_dfs.append(
        order_df.select(
            "gram", share, *(col(f"own_{name}").alias(name) for name in MODELS)
        )
    )
    loss_table = materialize(reduce(DataFrame.union, loss_dfs))
    release_materialized(*materialized_dfs)
    return loss_table
