"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from rulesieve.operators.distribution import lookup_join

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split a text into words. A null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("bigint")


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def nest_input_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_cols`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unnest_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns from ``row`` and append ``result_cols``, which replace columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def join_lookup_null_safe(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``lookup_df``, which must have one row per key. The join is null-safe and tolerates skewed keys."""
    key = struct(*join_keys).alias("lookup_key")
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    return lookup_join(
        df.select(key, "*"), lookup_df.select(key, *value_cols), ["lookup_key"], "left"
    ).drop("lookup_key")
