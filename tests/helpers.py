"""Helpers for building small test tables and comparing results as multisets of rows."""

import os
from collections import Counter

import duckdb
import pyarrow.parquet

from rulesieve.functions.literals import create_literal_df
from rulesieve.operators.rules import RuleSet
from rulesieve.queries.equivalent_sql import load_equivalent_sql
from rulesieve.sources.tables import (
    PATTERN_COLUMNS,
    RULE_COLUMNS,
    TABLE_COLUMNS,
    to_ddl_schema,
    table_path,
)


def make_rule(
    rule_id,
    first,
    second=".",
    third=".",
    backward=".",
    label=None,
    parent=None,
    **cells,
):
    patterns = dict(
        zip(PATTERN_COLUMNS.values(), (first, second, third, backward), strict=True)
    )
    defaults = {
        "rule_level": 2 if parent else 1,
        "upper_id": parent or "-1",
        "is_active": 1,
    }
    return {
        "rule_id": rule_id,
        "class_label_en": rule_id if label is None else label,
        **patterns,
        **defaults,
        **cells,
    }


def message(msg, the_date="2021-11-11", file_no="f1", **cells):
    defaults = {"row_key": "k", "mobile_id": "p", "event_time": "2021-11-11 10:00:00"}
    return {**defaults, "msg": msg, "the_date": the_date, "file_no": file_no, **cells}


def make_hit(mobile_id, the_date="2021-11-11", file_no="f1", **cells):
    defaults = {"time_slot": "t1", "date_slot": "0", "rule_hit": "old"}
    return {
        **defaults,
        "mobile_id": mobile_id,
        "the_date": the_date,
        "file_no": file_no,
        **cells,
    }


def make_df(spark, table, records):
    """Build a DataFrame with the declared schema of ``table``. Fields missing from a record are null."""
    columns = TABLE_COLUMNS[table]
    return create_literal_df(
        spark,
        ([record.get(name) for name in columns] for record in records),
        to_ddl_schema(columns),
    )


def make_rule_table(spark, *rules):
    return make_df(
        spark,
        "label_rules",
        ({"id": row_id, **rule} for row_id, rule in enumerate(rules, 1)),
    )


def rule_set(spark, *rules):
    return RuleSet.from_table(make_rule_table(spark, *rules))


def make_rule_text(*rules):
    """Build the contents of a rule file. A rule passed as a string is used as a raw line."""

    def format_line(rule):
        return (
            rule
            if isinstance(rule, str)
            else "\t".join(str(rule.get(name, "")) for name in RULE_COLUMNS)
        )

    return "".join(
        f"{line}\n" for line in ["\t".join(RULE_COLUMNS), *map(format_line, rules)]
    )


def read_records(data_dir, table):
    return pyarrow.parquet.read_table(table_path(data_dir, table)).to_pylist()


def rows(df, *columns):
    """Collect a DataFrame's rows as a multiset, optionally selecting only ``columns``."""
    return _to_multiset((df.select(*columns) if columns else df).toArrow())


def run_equivalent_sql(query, data_dir):
    """Run a query's equivalent SQL in DuckDB and return the column names and a multiset of rows."""
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        result = connection.sql(load_equivalent_sql(query)).to_arrow_table()
    return result.column_names, _to_multiset(result)


def get_data_file_mtimes(table):
    """Each data file of a partitioned table with the time at which it was written."""
    return {
        path: os.stat(path.removeprefix("file:")).st_mtime_ns
        for path in table.read().inputFiles()
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_multiset(table):
    return Counter(
        tuple(map(_normalize_value, record.values())) for record in table.to_pylist()
    )


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    if getattr(value, "tzinfo", None):
        return value.replace(tzinfo=None) - value.utcoffset()
    return value
