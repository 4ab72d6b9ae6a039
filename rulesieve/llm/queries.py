"""Corpus queries with production settings. Each takes a SparkSession and a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad

from rulesieve.llm import (
    cross_entropy,
    language,
    mixing,
    packing,
    quality,
    range_join,
    sharding,
    simhash,
)
from rulesieve.llm.frames import word_count
from rulesieve.llm.html import extraction
from rulesieve.llm.tokens import resolve_tokenizer_path
from rulesieve.operators.distribution import ensure_parallelism, lookup_join
from rulesieve.sources.tables import table_path
from rulesieve.storage import materialize

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
SHARDS = 8
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 0
MIN_COSINE = 0.95


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def repeating_weights(sources: Sequence[mixing.Source]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Split each document's token ``ids`` into pieces that fit a training sequence, and add ``ids_crc32``."""
    pieces = packing.tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the training sequence and offset of every piece, with a checksum in place of its token ids."""
    return packing.pack(checksummed_pieces(documents).drop("ids"), SEQUENCE_TOKENS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its direct and transitive near duplicates."""
    groups = simhash.near_duplicate_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes, across all copies, to a mix 1.5 times the corpus size."""
    size = word_count(col("text")).alias("size")
    sizes = materialize(
        read(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    plan = mixing.plan_mix(
        sizes, repeating_weights, MIX_SHARE, MAX_COPIES, size=col("size")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of similar byte size. Identical texts are adjacent."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(documents, SHARDS, group=col("text")).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. One third of the documents are ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    documents = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.fit_language_model(documents.filter("NOT held_out"))
    return language.predict_language(ensure_parallelism(documents), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into sequences of 2,048 tokens."""
    return packing_manifest(read(spark, data_dir, "documents"))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference (high-quality, non-toxic subset vs. corpus). Lower is better."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    target_ids = (
        read(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
        .distinct()
    )
    labelled = lookup_join(
        ensure_parallelism(documents),
        materialize(target_ids.withColumn("good", lit(True))),
        ["doc_id"],
        "left",
    )
    return cross_entropy.score(
        documents, cross_entropy.fit_models(labelled, in_target=col("good"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return range_join.near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), MIN_COSINE
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, removing menus, adverts, comments and other boilerplate."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    model = extraction.fit_extractor(extraction.generate_self_labelled_examples(pages))
    return extraction.extract(ensure_parallelism(pages), model).drop("html")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source thresholds."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    report = quality.quality_report(read(spark, data_dir, "documents"))
    return report.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )
