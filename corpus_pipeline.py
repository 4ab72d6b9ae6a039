"""Corpus preparation pipeline: language identification, quality filtering, deduplication, mixing and packing.

Each stage consumes the previous stage's output. All stages except the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulesieve.llm import language, mixing, packing, quality, queries, simhash
from rulesieve.storage import materialize, release_materialized


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not identified by a language model fitted on ``lang``."""
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive texts, and outliers per language and source. Null keys form their own group."""
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words. Copies keep their id."""
    return mixing.mix(
        docs,
        queries.repeating_weights,
        total_share=queries.MIX_SHARE,
        max_copies=queries.MAX_COPIES,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and return one row per chunk with its token ids, sequence and offset."""
    return packing.pack(queries.checksummed_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = result
    return docs
