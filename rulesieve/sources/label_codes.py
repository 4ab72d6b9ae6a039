"""The mapping from label names to short feature codes, stored as a TOML file of ``name = "code"`` pairs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rulesieve.operators.bounds import collect_at_most
from rulesieve.sources.config import read_toml, write_toml

MAX_LABEL_CODES = 10_000


def label_codes_from_table(df: DataFrame) -> dict[str, str]:
    """Collect ``df`` into a mapping from ``label_name`` to ``label_code``."""
    return dict(
        collect_at_most(
            df.select("label_name", "label_code"), MAX_LABEL_CODES, "label codes"
        )
    )


def read_label_codes(spark: SparkSession, path: str) -> dict[str, str]:
    codes = read_toml(spark, path)
    invalid_labels = [name for name, code in codes.items() if not isinstance(code, str)]
    if invalid_labels:
        raise ValueError(
            f"{path}: the codes of {', '.join(invalid_labels)} are not text"
        )
    if len(codes) > MAX_LABEL_CODES:
        raise ValueError(f"{path} holds more than {MAX_LABEL_CODES:,} label codes")
    return codes


def write_label_codes(spark: SparkSession, path: str, codes: Mapping[str, str]) -> None:
    write_toml(spark, path, dict(sorted(codes.items())))
