"""Mergeable quantile sketches with bounded relative error (DDSketch; Masson, Rim and Lee, 2019), as DataFrames.

A sketch counts values in buckets whose boundaries grow geometrically, and merging sums the counts. Unlike
a randomised sketch, its results are deterministic and independent of row order and partitioning.
Values between 1e-9 and 1e9 occupy at most about 4,000 buckets, regardless of row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when, zeroifnull

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ``count`` per key and ``bucket``. Zeros go in the null bucket; nulls and negatives are excluded."""
    bucket = ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(value >= 0).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key. The inputs may be grouped by ``keys`` or at a finer granularity."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each key's ``count`` and, for each named probability, the smallest value whose CDF reaches it."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = zeroifnull(
        (1 - RELATIVE_ERROR) * F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
    )
    estimates = (
        F.min(when(col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    with_cdf = merge(sketches, keys).withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
