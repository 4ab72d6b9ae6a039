"""Evaluate a rule set on messages in a single pass with no shuffle, running each rule at most once per row.

All functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    flatten,
    transform,
)

from rulesieve.functions.calendar import date_slot, time_slot, valid_day
from rulesieve.functions.labels import format_labels
from rulesieve.functions.matching import any_of, found, with_match_columns
from rulesieve.operators.rules import Rule, RuleSet


def passes_patterns(rule: Rule) -> str:
    """Return a SQL predicate that is true when ``msg`` matches all forward patterns but not the backward pattern."""
    forward = found(*rule.forward)
    return (
        forward
        if rule.backward is None
        else f"{forward} AND NOT {found(rule.backward)}"
    )


def is_opened(rule: Rule) -> str:
    """Return a SQL predicate that is true when the rule is level 1 or one of its openers is in ``fired``."""
    return (
        "true"
        if rule.level == 1
        else any_of([f"array_contains(fired, {opener})" for opener in rule.openers])
    )


def with_fired_rules(
    messages: DataFrame, rules: RuleSet, candidates_col: str | None = None
) -> DataFrame:
    """Add ``fired``, the positions of the rules that fire on each row. No rule fires on a null ``msg``.

    ``candidates_col`` names an array column of the rule positions to evaluate per row; other rules are skipped.
    """
    evaluated = apply_rule_cascade(
        with_match_columns(messages, rules.patterns),
        rules,
        passes_patterns,
        candidates_col,
    )
    return evaluated.select(*messages.columns, "fired")


def apply_rule_cascade(
    df: DataFrame,
    rules: RuleSet,
    build_predicate: Callable[[Rule], str],
    candidates_col: str | None = None,
) -> DataFrame:
    """Add ``fired`` by evaluating each rule's SQL predicate. Analyses use this to replay rules on known outcomes.

    ``array_compact`` also keeps the predicates out of whole-stage code generation, which would put all
    rules into one method too large for the JVM to JIT-compile, halving throughput.
    """
    df = df.withColumn("fired", expr("CAST(array() AS ARRAY<INT>)"))
    for stage in rules.stages():
        predicates = [
            (rule.position, f"{is_opened(rule)} AND {build_predicate(rule)}")
            for rule in stage
        ]
        if candidates_col is None:
            stage_hits = f"array_compact(array({', '.join(f'IF({predicate}, {position}, NULL)' for position, predicate in predicates)}))"
        else:
            stage_hits = f"filter({candidates_col}, listed -> {_build_binary_search_expr(predicates)})"
        any_opened = any_of(list(dict.fromkeys(map(is_opened, stage))))
        fired_expr = f"IF({any_opened}, concat(fired, {stage_hits}), fired)"
        df = df.withColumn("fired", expr(fired_expr))
    return prevent_filter_pushdown(df, "fired")


def prevent_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Block pushdown of downstream filters on ``column``, which would re-evaluate its expression."""
    return df.withColumn(column, explode(array(column)))


def label_pieces(rules: RuleSet, fired_col: str = "fired") -> Column:
    """Return the fired rules' labels, split on commas and deduplicated."""
    label_arrays = transform(
        fired_col,
        lambda position: rules.attribute("label_pieces", position, "array<string>"),
    )
    return array_distinct(flatten(label_arrays))


def with_rule_hit(
    df: DataFrame, rules: RuleSet, candidates_col: str | None = None
) -> DataFrame:
    """Add ``rule_hit``, each row's sorted, comma-separated labels, or an empty string if no rule fires."""
    labelled = with_fired_rules(df, rules, candidates_col).withColumn(
        "rule_hit", format_labels(label_pieces(rules))
    )
    return prevent_filter_pushdown(labelled.drop("fired"), "rule_hit")


def get_labelled_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the rows that receive a label, with their ``rule_hit``. Dates are not validated."""
    return with_rule_hit(df, rules).filter(col("rule_hit") != "")


def build_hit_rows(
    messages: DataFrame, rules: RuleSet, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Build one result table row per labelled message with a valid date.

    ``keep`` lists additional message columns to include after ``mobile_id``.
    """
    valid_messages = messages.filter(valid_day("the_date").isNotNull())
    return get_labelled_rows(valid_messages, rules).select(
        "mobile_id",
        *keep,
        time_slot("event_time").alias("time_slot"),
        date_slot("the_date").alias("date_slot"),
        "rule_hit",
        "the_date",
        "file_no",
    )


def build_hit_rows_with_text(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Build hit rows that include the message's event time and text, for manual rule review."""
    return build_hit_rows(messages, rules, keep=("event_time", "msg"))


def preview_hits(messages: DataFrame, rules: RuleSet, limit: int) -> DataFrame:
    """Return ``msg`` and ``rule_hit`` for up to ``limit`` arbitrary hits. The scan stops at the limit."""
    return (
        build_hit_rows_with_text(messages, rules).select("msg", "rule_hit").limit(limit)
    )


def explode_fired_rules(
    df: DataFrame, rules: RuleSet, candidates_col: str | None = None
) -> DataFrame:
    """Return one row per input row and fired rule, with the rule's ``position``."""
    return (
        with_fired_rules(df, rules, candidates_col)
        .withColumn("position", explode("fired"))
        .drop("fired")
    )


def _build_binary_search_expr(predicates: Sequence[tuple[int, str]]) -> str:
    """Build a SQL binary search for the predicate at position ``listed``. The input must be sorted by position."""
    if len(predicates) == 1:
        ((position, predicate),) = predicates
        return f"listed = {position} AND {predicate}"
    middle = len(predicates) // 2
    return f"IF(listed < {predicates[middle][0]}, {_build_binary_search_expr(predicates[:middle])}, {_build_binary_search_expr(predicates[middle:])})"
