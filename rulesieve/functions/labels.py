"""Column expressions for comma-separated labels and null or empty identifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    lit,
    map_from_arrays,
    nullif,
    sort_array,
    split,
    try_element_at,
)

from rulesieve.functions.literals import literal_array


def parse_labels(labels_csv: Column | str) -> Column:
    """Split a comma-separated string into an array of distinct, non-empty labels. Whitespace is not trimmed."""
    return array_remove(array_distinct(split(labels_csv, ",")), "")


def format_labels(labels: Column | str) -> Column:
    """Sort labels by code point and join them with commas, so that equal sets produce the same string."""
    return array_join(sort_array(labels), ",")


def get_label_code(label: Column, codes: Mapping[str, str]) -> Column:
    """Look up a label's short code, returning null if it has none."""
    return try_element_at(
        map_from_arrays(literal_array(codes), literal_array(codes.values())), label
    )


def is_non_empty(column: str) -> Column:
    """Return whether a string column is neither null nor empty."""
    return col(column).isNotNull() & (col(column) != "")


def null_if_empty(column: str) -> Column:
    """Replace empty strings with null."""
    return nullif(col(column), lit(""))
