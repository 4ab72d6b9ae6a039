"""Convert small driver-side values to SQL literals, columns and DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def sql_literal(value: str | int | Sequence | None) -> str:
    """Render a string, integer, sequence or None as a SQL literal.

    Strings are hex-encoded, so quotes, backslashes and ``${...}`` in a pattern need no escaping
    under any parser setting. Spark's constant folding turns the cast back into a plain literal.
    """
    if value is None:
        return "CAST(NULL AS STRING)"
    if isinstance(value, str):
        return f"CAST(X'{value.encode('utf-8').hex()}' AS STRING)"
    if isinstance(value, int):
        return str(value)
    return f"array({', '.join(map(sql_literal, value))})"


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal with a single ``F.expr`` call, regardless of its length."""
    return expr(f"CAST({sql_literal(list(values))} AS ARRAY<{element_type}>)")


def is_one_of(expression: str, values: Iterable[str]) -> Column:
    """Build an ``IN`` predicate for a SQL expression. On partition columns this enables partition pruning."""
    in_list = ", ".join(map(sql_literal, sorted(set(values))))
    return expr(f"{expression} IN ({in_list})" if in_list else "false")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with exact size statistics for the planner, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
