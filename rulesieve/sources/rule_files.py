"""Read and write tab-separated rule files.

These files are edited by hand, and patterns often contain quotes, backslashes and significant whitespace,
so lines are split on every tab with no unquoting or trimming.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    row_number,
    size,
    split,
    when,
)

from rulesieve.functions.literals import create_literal_df
from rulesieve.operators.bounds import collect_at_most
from rulesieve.sources.tables import RULE_COLUMNS
from rulesieve.storage import materialize, write_text

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
MAX_SAVED_RULES = 100_000


@dataclass(frozen=True)
class RuleFile:
    """A parsed rule file: typed ``rules`` with their ``line_no``, and the malformed lines in ``misshapen``."""

    rules: DataFrame
    misshapen: DataFrame


def read_rule_file(spark: SparkSession, path: str) -> RuleFile:
    """Read a rule file from shared storage. If ``path`` is a folder, its files are concatenated in name order."""
    return parse_rule_lines(materialize(_read_numbered_lines(spark, path)))


def parse_rule_text(spark: SparkSession, text: str) -> RuleFile:
    """Parse the contents of a rule file that executors cannot access, such as one deployed with the job."""
    return parse_rule_lines(
        create_literal_df(
            spark, enumerate(text.split("\n"), 1), "line_no bigint, raw_line string"
        )
    )


def parse_rule_lines(lines: DataFrame) -> RuleFile:
    """Parse rows of ``line_no`` and ``raw_line``. Raises ValueError unless line 1 is the expected header."""
    line = regexp_replace("raw_line", r"\r\z", "")
    split_df = lines.filter(line != "").withColumn("cells", split(line, "\t"))
    _check_header(split_df)
    body_df = split_df.filter(col("line_no") > 1)
    is_well_formed = size("cells") == len(RULE_COLUMNS)
    fields = [
        _cast_field(index, data_type).alias(name)
        for index, (name, data_type) in enumerate(RULE_COLUMNS.items())
    ]
    return RuleFile(
        rules=body_df.filter(is_well_formed).select("line_no", *fields),
        misshapen=body_df.filter(~is_well_formed).select(
            "line_no", size("cells").alias("cell_count"), "raw_line"
        ),
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``raw_line`` values as UTF-8 text, ordered by ``line_no``."""
    lines.orderBy("line_no").select("raw_line").write.text(path, lineSep="\n")


def write_rule_file(rules: DataFrame, path: str) -> None:
    """Write a rule table to a single file with a header, ordered by ``id``, for manual editing and deployment."""
    rows = collect_at_most(
        rules.select(*RULE_COLUMNS).orderBy("id"), MAX_SAVED_RULES, "rules in one file"
    )
    lines = [
        list(RULE_COLUMNS),
        *(["" if value is None else str(value) for value in row] for row in rows),
    ]
    for fields in lines:
        if any("\t" in field or "\n" in field for field in fields):
            raise ValueError(
                f"rule {fields[1]} holds a tab or a line feed, which a rule file cannot"
            )
    write_text(
        rules.sparkSession, path, "".join("\t".join(fields) + "\n" for fields in lines)
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines within each input split, then offset them by the line count of all preceding splits."""
    lines = (
        spark.read.schema("raw_line string")
        .text(path, lineSep="\n")
        .select("raw_line", "_metadata.file_path", "_metadata.file_block_start")
        .withColumn("position", monotonically_increasing_id())
    )
    split_key = ["file_path", "file_block_start"]
    line_counts = lines.groupBy(*split_key).count()
    offsets = line_counts.select(
        *split_key,
        (F.sum("count").over(Window.orderBy(*split_key)) - col("count")).alias(
            "offset"
        ),
    )
    line_in_split = row_number().over(
        Window.partitionBy(*split_key).orderBy("position")
    )
    return lines.join(offsets, split_key).select(
        (col("offset") + line_in_split).alias("line_no"), "raw_line"
    )


def _check_header(split_df: DataFrame) -> None:
    header = (
        split_df.filter(col("line_no") == 1).select(array_join("cells", "\t")).first()
    )
    if header is None or header[0].removeprefix(BYTE_ORDER_MARK).split("\t") != list(
        RULE_COLUMNS
    ):
        raise ValueError(
            f"the first line of a rule file must name the columns {', '.join(RULE_COLUMNS)}"
        )


def _cast_field(index: int, data_type: str) -> Column:
    field = get("cells", index)
    if data_type == "string":
        return nullif(field, lit(""))
    return when(field.rlike(r"\A-?[0-9]+\z"), field.try_cast(data_type))
