"""Repartitioning and skew-aware join helpers that balance work across cores and tasks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from rulesieve.storage import materialize

# Session config keys and defaults: the maximum lookup size to broadcast, and the maximum rows of one key per task.
BROADCAST_BYTES = ("spark.rulesieve.broadcastBytes", 64 * 1024 * 1024)
ROWS_PER_TASK = ("spark.rulesieve.rowsPerTask", 2_000_000)

_FIELD_OVERHEAD_BYTES = 16
_BLOOM_BYTES_PER_WORD = 40
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_MAX_KEYS_PER_WORD = 32
_SAMPLED_ROWS_PER_TASK = 100


def count_input_splits(scan: DataFrame) -> int:
    """Return the number of input partitions in a scan. This lists its files but does not open them."""
    return scan.rdd.getNumPartitions()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per task."""
    return _get_int_setting(spark, ROWS_PER_TASK)


def is_underpartitioned(scan: DataFrame) -> bool:
    return (
        count_input_splits(scan) * 2
        <= scan.sparkSession.sparkContext.defaultParallelism
    )


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to keep the cores busy; otherwise return it unchanged.

    Pattern matching costs far more per row than shuffling, so this is worthwhile for single batches.
    """
    return (
        scan.repartition(scan.sparkSession.sparkContext.defaultParallelism)
        if is_underpartitioned(scan)
        else scan
    )


def salt(columns: Sequence[str], num_buckets: Column) -> Column:
    """Return a salt in ``[0, num_buckets)`` that distributes even identical rows and is stable across task retries."""
    return (pmod(xxhash64(*columns), num_buckets) + spark_partition_id()) % num_buckets


class LookupSize(NamedTuple):
    """Upper bounds on a lookup table's in-memory size in bytes and the cardinality of its first join key."""

    bytes: int
    keys: int

    @staticmethod
    def aggregates(df: DataFrame) -> list[Column]:
        length_sql = " + ".join(
            f"coalesce(octet_length(CAST({column} AS STRING)), 0)"
            for column in df.columns
        )
        row_bytes = expr(f"{length_sql} + {_FIELD_OVERHEAD_BYTES * len(df.columns)}")
        return [zeroifnull(F.sum(row_bytes)), count("*")]

    @classmethod
    def of(cls, df: DataFrame) -> LookupSize:
        return cls(*df.agg(*cls.aggregates(df)).first())

    def fits_broadcast(self, spark: SparkSession) -> bool:
        return self.bytes <= _get_int_setting(spark, BROADCAST_BYTES)


class BloomFilter(NamedTuple):
    """A blocked Bloom filter stored as a DataFrame: each key sets three bits in one of ``words`` 64-bit words."""

    key: str
    words: int
    summary: DataFrame | None

    @classmethod
    def of(cls, lookup: DataFrame, key: str, size: LookupSize) -> BloomFilter:
        """Build a filter within the broadcast limit. ``summary`` is ``None`` if the distinct keys would saturate it."""
        max_words = (
            _get_int_setting(lookup.sparkSession, BROADCAST_BYTES)
            // _BLOOM_BYTES_PER_WORD
        )
        noop_filter = cls(
            key, min(size.keys // _BLOOM_KEYS_PER_WORD + 1, max_words), None
        )
        capacity = noop_filter.words * _BLOOM_MAX_KEYS_PER_WORD
        if (
            size.keys >= capacity
            and lookup.agg(approx_count_distinct(key)).first()[0] >= capacity
        ):
            return noop_filter
        word_index, bitmask = noop_filter._place()
        return cls(
            key,
            noop_filter.words,
            lookup.groupBy(word_index.alias("filter_word")).agg(
                bit_or(bitmask).alias("filter_bits")
            ),
        )

    def materialized(self) -> BloomFilter:
        return (
            self
            if self.summary is None
            else self._replace(summary=materialize(self.summary))
        )

    def apply(self, facts: DataFrame) -> DataFrame:
        if self.summary is None:
            return facts
        word_index, bitmask = self._place()
        might_contain = (word_index == col("filter_word")) & (
            bitmask.bitwiseAND(bitwise_not("filter_bits")) == 0
        )
        return facts.join(broadcast(self.summary), might_contain, "left_semi")

    def _place(self) -> tuple[Column, Column]:
        hash_sql = f"xxhash64({self.key})"
        bitmask_sql = " | ".join(
            f"shiftleft(1L, shiftright({hash_sql}, {shift}) & 63)"
            for shift in (0, 6, 12)
        )
        return expr(f"shiftrightunsigned({hash_sql}, 18) % {self.words}"), expr(
            bitmask_sql
        )


def prefilter_by_key(
    facts: DataFrame, lookup: DataFrame, key: str, size: LookupSize
) -> DataFrame:
    """Filter ``facts`` to rows whose ``key`` is in ``lookup``, without shuffling it. May keep a few false positives."""
    return BloomFilter.of(lookup, key, size).apply(facts)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    size: LookupSize | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to a ``lookup`` with few rows per key.

    The lookup is measured unless ``size`` is given, and broadcast if it is small enough. Otherwise a
    sort-merge join is used, with ``facts`` prefiltered where possible and each skewed key salted across as many
    tasks as it needs. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; the result is always exact.
    """
    join_keys, size = list(join_keys), size or LookupSize.of(lookup)
    if size.fits_broadcast(facts.sparkSession):
        return facts.join(broadcast(lookup), join_keys, how)

    if how in ("inner", "left_semi"):
        facts = prefilter_by_key(facts, lookup, join_keys[0], size)
    skewed_keys = broadcast(_find_skewed_keys(facts, join_keys))
    num_buckets = coalesce("ways", lit(1))

    def add_bucket_count(df: DataFrame) -> DataFrame:
        return df.withColumn("key_hash", xxhash64(*join_keys)).join(
            skewed_keys, "key_hash", "left"
        )

    hashable_cols = [
        name
        for name, data_type in facts.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    salted_facts = add_bucket_count(facts).select(
        *facts.columns, salt(hashable_cols, num_buckets).alias("salt")
    )
    replicated_lookup = add_bucket_count(lookup).select(
        *lookup.columns, explode(sequence(lit(0), num_buckets - 1)).alias("salt")
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*join_keys, "salt"], how
    ).drop("salt")


def _find_skewed_keys(facts: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key that exceeds the per-task row limit, estimated from a sample.

    Each skewed key fills at least one task, so there are fewer skewed keys than tasks. A key missed by the
    sample is still joined correctly, in a single task.
    """
    max_rows = rows_per_task(facts.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / max_rows)
    sample = facts.select(xxhash64(*join_keys).alias("key_hash")).sample(
        fraction, seed=0
    )
    bucket_counts = sample.groupBy("key_hash").agg(
        ceil(count("*") / (fraction * max_rows)).alias("ways")
    )
    return materialize(bucket_counts.filter(col("ways") > 1))


def _get_int_setting(spark: SparkSession, setting: tuple[str, int]) -> int:
    name, default = setting
    return int(spark.conf.get(name, str(default)))
