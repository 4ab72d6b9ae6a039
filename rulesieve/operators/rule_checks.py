"""Validate a rule table, reporting every error instead of failing on the first."""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    lit,
    min_by,
    pandas_udf,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    try_reflect,
    when,
)

from rulesieve.functions import patterns
from rulesieve.functions.patterns import (
    dialect_differences,
    has_conditional_group,
    get_compile_error,
    to_java,
)
from rulesieve.operators.rules import NO_EXCLUSION, is_active_rule
from rulesieve.sources.rule_files import RuleFile
from rulesieve.sources.tables import PATTERN_COLUMNS
from rulesieve.storage import materialize, release_materialized

# Pickle the pattern helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(patterns)

_ID_RANGE_BITS = 10
# Virtual root that precedes the first rule and acts as the opener of every level-1 rule.
_ROOT_NODE = 0


def lint_rule_file(rule_file: RuleFile) -> DataFrame:
    """Return ``line_no`` and ``fault`` for every error that would fail a job or silently disable a rule."""
    errors = _with_lint_errors(rule_file.rules).select(
        "line_no", explode("faults").alias("fault")
    )
    return errors.unionByName(
        rule_file.misshapen.select("line_no", lit("cell_count").alias("fault"))
    )


def split_valid_rules(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a draft's active rules into a valid rule table and the rejected rules, with their ``reason``.

    Rules with a lint error or a pattern that is not valid in both regex dialects are rejected,
    along with all their descendants.
    """
    reasons = concat(
        "faults", _matching_condition_names({"not_portable": col("not_portable")})
    )
    active_rules = materialize(
        _with_lint_errors(rules)
        .where(is_active_rule())
        .select(*rules.columns, reasons.alias("reasons"))
    )
    orphans = resolve_ancestry(active_rules.where(size("reasons") == 0)).where(
        col("status") == "broken"
    )
    checked_rules = active_rules.join(
        orphans.select("rule_id", "status"), "rule_id", "left"
    ).withColumn(
        "reason",
        when(col("status").isNotNull(), "parent_dropped").otherwise(
            array_join("reasons", ",")
        ),
    )
    valid_rules = checked_rules.where(col("reason") == "").select(*rules.columns)
    return valid_rules, checked_rules.where(col("reason") != "").select(
        "line_no", "rule_id", "reason"
    )


def resolve_ancestry(rules: DataFrame) -> DataFrame:
    """Classify each active rule's parent chain as ``rooted`` at a level-1 rule, ``broken``, or ``cyclic``.

    Uses pointer jumping, so a chain of n rules takes log n iterations.
    If an iteration resolves no rules, all remaining rules are in a cycle or lead to one.
    """
    deduplicated = (
        rules.where(is_active_rule() & col("rule_id").isNotNull())
        .groupBy("rule_id")
        .agg(min_by(struct("rule_level", "upper_id"), "line_no").alias("line"))
    )
    is_root = col("line.rule_level") == 1
    ancestry = materialize(
        deduplicated.select(
            "rule_id",
            when(is_root, "rooted").alias("status"),
            when(is_root, col("rule_id"))
            .otherwise(col("line.upper_id"))
            .alias("ancestor"),
            when(is_root, 0).otherwise(1).alias("depth"),
        )
    )
    unresolved_count = ancestry.where(col("status").isNull()).count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        previous_ancestry = ancestry
        ancestry = materialize(_advance_ancestor_pointers(ancestry))
        release_materialized(previous_ancestry)
        unresolved_count, previous_count = (
            ancestry.where(col("status").isNull()).count(),
            unresolved_count,
        )
    is_rooted = col("status") == "rooted"
    return ancestry.select(
        "rule_id",
        coalesce("status", lit("cyclic")).alias("status"),
        when(is_rooted, col("ancestor")).alias("root_id"),
        when(is_rooted, col("depth")).alias("depth"),
    )


def compute_evaluation_order(rule_table: DataFrame) -> DataFrame:
    """Return each active rule's evaluation order, its openers (level 2 only) and whether it is reachable."""
    active_rules = _with_evaluation_order(rule_table.where(is_active_rule())).select(
        *("rule_id", "run_order", "rule_level", "class_label_en"),
        when(col("rule_level") == 2, col("upper_id")).alias("upper_id"),
    )
    parents = active_rules.groupBy(col("rule_id").alias("upper_id")).agg(
        min_by("class_label_en", "run_order").alias("parent_label")
    )
    rules_by_label = active_rules.groupBy(
        col("class_label_en").alias("parent_label")
    ).agg(sort_array(collect_list(struct("run_order", "rule_id"))).alias("carriers"))
    preceding_rules = F.filter(
        "carriers", lambda rule: rule["run_order"] < col("run_order")
    )
    joined = active_rules.join(parents, "upper_id", "left").join(
        rules_by_label, "parent_label", "left"
    )
    ordered = materialize(
        joined.withColumn("earlier", preceding_rules).drop("carriers")
    )
    is_root = col("rule_level") == 1
    dependencies = when(is_root, array(lit(_ROOT_NODE))).otherwise(
        col("earlier.run_order")
    )
    reachable = _find_reachable_rules(
        ordered.select("run_order", explode(dependencies).alias("opener"))
    )
    return ordered.join(reachable, "run_order", "left").select(
        *("rule_id", "run_order", "rule_level", "class_label_en", "parent_label"),
        when(~is_root, concat_ws(",", "earlier.rule_id")).alias("openers"),
        col("opener").isNotNull().alias("reachable"),
    )


def check_pattern_portability(rules: DataFrame) -> DataFrame:
    """Return the patterns that are not portable between Python and Spark SQL, each with a SQL rewrite.

    Each pattern appears once, with its ``uses`` count and the line, slot and rule of its first use.
    ``verdict`` is ``broken``, ``python_only``, ``sql_only`` or ``reads_differently``. With ``RLIKE``,
    ``sql_rewrite`` matches exactly what the job matches; it is null if SQL has no equivalent.
    """
    unpivoted = rules.unpivot(
        ["line_no", "rule_id"], list(PATTERN_COLUMNS.values()), "slot", "pattern"
    )
    slots = unpivoted.replace(
        {column: slot for slot, column in PATTERN_COLUMNS.items()}, subset="slot"
    )
    used_patterns = slots.where(
        (col("slot") != "backward") | (col("pattern") != NO_EXCLUSION)
    ).dropna(subset="pattern")
    first_use = F.min(struct("line_no", "slot", "rule_id")).alias("first_use")
    distinct_patterns = used_patterns.groupBy("pattern").agg(
        count("*").alias("uses"), first_use
    )
    analyzed = distinct_patterns.select(
        "*",
        _analyze_python_regex("pattern").alias("python"),
        _is_valid_java_regex("pattern").alias("java"),
    )
    valid_in_python = col("python.error").isNull()
    valid_in_java = col("java")
    verdict = (
        when(~valid_in_python & ~valid_in_java, "broken")
        .when(~valid_in_java, "python_only")
        .when(~valid_in_python, "sql_only")
        .when(col("python.differences") != "", "reads_differently")
    )
    return analyzed.select(
        *("pattern", "uses", "first_use.*"),
        verdict.alias("verdict"),
        coalesce("python.error", "python.differences").alias("detail"),
        when(_is_valid_java_regex("python.rewrite"), col("python.rewrite")).alias(
            "sql_rewrite"
        ),
    ).where(col("verdict").isNotNull())


def _with_lint_errors(rules: DataFrame) -> DataFrame:
    """Add ``faults``, each line's lint errors, and ``not_portable``, which flags lines with a non-portable pattern."""
    line_patterns = rules.select(
        "line_no",
        explode(array_compact(array(*PATTERN_COLUMNS.values()))).alias("pattern"),
    )
    analyzed = line_patterns.select(
        "*",
        _analyze_python_regex("pattern").alias("python"),
        _is_valid_java_regex("pattern").alias("java"),
    )
    valid_in_python = col("python.error").isNull()
    valid_in_java = col("java")
    pattern_flags = analyzed.groupBy("line_no").agg(
        bool_or(~valid_in_python & ~valid_in_java).alias("bad_pattern"),
        bool_or(
            ~valid_in_python | ~valid_in_java | col("pattern").contains("&&")
        ).alias("not_portable"),
    )
    has_active_flag = col("is_active") == 1
    is_active = is_active_rule()
    id_counts = (
        rules.where(has_active_flag)
        .groupBy("rule_id")
        .agg(count("*").alias("uses"), bool_or(is_active).alias("runs"))
    )
    parents = id_counts.select(
        col("rule_id").alias("upper_id"), col("runs").alias("has_parent")
    )
    required_values = array("rule_id", "class_label_en", *PATTERN_COLUMNS.values())
    error_conditions = {
        "bad_flag": ~col("is_active").isin(0, 1).eqNullSafe(True),
        "bad_level": has_active_flag & ~is_active.eqNullSafe(True),
        "empty_cell": is_active & exists(required_values, lambda value: value.isNull()),
        "repeated_id": is_active & (col("uses") > 1),
        "no_parent": is_active
        & (col("rule_level") == 2)
        & ~col("has_parent").eqNullSafe(True),
        "bad_pattern": is_active & col("bad_pattern"),
    }
    return (
        rules.join(pattern_flags, "line_no", "left")
        .join(id_counts, "rule_id", "left")
        .join(parents, "upper_id", "left")
        .select(
            *rules.columns,
            "not_portable",
            _matching_condition_names(error_conditions).alias("faults"),
        )
    )


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _advance_ancestor_pointers(ancestry: DataFrame) -> DataFrame:
    unresolved = ancestry.where(col("status").isNull()).alias("walk")
    advanced = unresolved.join(
        ancestry.alias("next"), col("walk.ancestor") == col("next.rule_id"), "left"
    ).select(
        "walk.rule_id",
        when(col("next.rule_id").isNull(), "broken")
        .otherwise(col("next.status"))
        .alias("status"),
        "next.ancestor",
        (col("walk.depth") + col("next.depth")).alias("depth"),
    )
    return ancestry.where(col("status").isNotNull()).unionByName(advanced)


def _with_evaluation_order(active_rules: DataFrame) -> DataFrame:
    """Add ``run_order``: the row number within an id range, offset by the row counts of earlier ranges and levels."""
    partition_cols = ["rule_level", "id_range"]
    bucketed = active_rules.withColumn(
        "id_range", coalesce(shiftright("id", _ID_RANGE_BITS), lit(-(2**63)))
    )
    level_offset = when(
        col("rule_level") == 2, active_rules.where("rule_level = 1").count()
    ).otherwise(0)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("rule_level").orderBy("id_range")
    )
    offset = (level_offset + cumulative_count - col("count")).alias("offset")
    numbered = bucketed.withColumn(
        "within", row_number().over(Window.partitionBy(*partition_cols).orderBy("id"))
    )
    with_offsets = numbered.join(
        bucketed.groupBy(*partition_cols).count().select(*partition_cols, offset),
        partition_cols,
    )
    return with_offsets.withColumn(
        "run_order", (col("offset") + col("within")).cast("int")
    )


def _find_reachable_rules(edges: DataFrame) -> DataFrame:
    """Return the rules with a path of ``opener`` edges to the root. Each iteration doubles the path length."""
    edges = materialize(edges)
    reaches_root = col("opener") == _ROOT_NODE
    while not edges.where(~reaches_root).isEmpty():
        unresolved = edges.join(
            edges.where(reaches_root).select("run_order"), "run_order", "left_anti"
        )
        two_hop_edges = unresolved.join(
            edges.toDF("opener", "further"), "opener"
        ).select("run_order", "further")
        next_edges = materialize(
            edges.where(reaches_root).union(two_hop_edges).distinct()
        )
        release_materialized(edges)
        edges = next_edges
    return edges


def _is_valid_java_regex(pattern_col: str) -> Column:
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), col(pattern_col)
    ).isNotNull()


def _analyze_python_regex(pattern_col: str) -> Column:
    """Return a pattern's Python compile ``error`` or, if it compiles, its ``differences`` from SQL and its ``rewrite``."""

    def analyze_pattern(pattern: str) -> tuple[str | None, str | None, str | None]:
        if error := get_compile_error(pattern):
            return error, None, None
        return (
            None,
            ",".join(dialect_differences(pattern)),
            None if has_conditional_group(pattern) else to_java(pattern),
        )

    @pandas_udf("error string, differences string, rewrite string")
    def analyze_batch(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [analyze_pattern(pattern) for pattern in batch],
            columns=["error", "differences", "rewrite"],
            dtype=object,
        )

    return analyze_batch(pattern_col)
