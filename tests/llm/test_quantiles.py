"""Test quantile sketches against exact quantiles."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from rulesieve.llm import quantiles

QUANTILES = {"least": 0.0, "first": 0.25, "median": 0.5, "most": 1.0}


def test_sketch_stays_small_and_within_error_bound_over_wide_range(spark):
    value_expr = (
        "IF(id % 5 = 0, 0, exp(pmod(xxhash64(id), 40000) / 1000 - 20)) AS value"
    )
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, NULL, 'hot') AS key", value_expr
    )
    sketches_df = quantiles.build_sketch(df, ["key"], col("value"))
    records = df.collect()
    assert sketches_df.count() < 2 * 4_100
    actual = quantiles.estimate_quantiles(sketches_df, ["key"], **QUANTILES).collect()
    assert {row.key for row in actual} == {None, "hot"}
    for key, count, *estimates in actual:
        group_values = [row.value for row in records if row.key == key]
        exact = np.quantile(
            group_values, list(QUANTILES.values()), method="inverted_cdf"
        )
        assert count == len(group_values)
        assert estimates == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR, abs=0)


def test_ignores_null_and_negative_values(spark):
    df = spark.createDataFrame(
        [(1, None), (1, -2.0), (1, 0.0), (2, None)], "key int, value double"
    )
    sketches_df = quantiles.build_sketch(df, ["key"], col("value"))
    assert quantiles.estimate_quantiles(sketches_df, ["key"], median=0.5).collect() == [
        (1, 1, 0.0)
    ]
