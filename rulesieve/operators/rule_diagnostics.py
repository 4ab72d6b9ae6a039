"""Diagnostic reports on how each rule, condition and exclusion term behaves on real messages.

Each report evaluates all rules in a single pass over the messages. Count reports first reduce
each row to a few small integers, which are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_remove,
    array_union,
    arrays_overlap,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    map_from_entries,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from rulesieve.functions.labels import format_labels
from rulesieve.functions.literals import create_literal_df
from rulesieve.functions.matching import (
    first_match,
    found,
    build_prefilter_condition,
    with_match_columns,
    get_residual_patterns,
)
from rulesieve.functions.patterns import split_alternatives
from rulesieve.operators.labelling import (
    apply_rule_cascade,
    explode_fired_rules,
    is_opened,
    label_pieces,
    passes_patterns,
    with_fired_rules,
)
from rulesieve.operators.rules import Rule, RuleSet

# Bit in the ``failures`` bitmask for each condition that can fail after a rule's first pattern matches.
FAILURE_BITS = {"forward_2": 1, "forward_3": 2, "backward": 4, "parent": 8}


def get_hits_by_rule(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one row per message and fired rule, with the rule's labels."""
    return explode_fired_rules(messages, rules).select(
        "row_key",
        "mobile_id",
        "the_date",
        "file_no",
        rules.attribute("rule_id").alias("rule_id"),
        rules.attribute("level", data_type="int").alias("rule_level"),
        rules.attribute("label").alias("class_label_en"),
        rules.attribute("domain").alias("domain_label_en"),
    )


def count_rule_hits(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Return every ``rule_id`` with its hit count in ``fired``."""
    return rules.for_each(
        explode_fired_rules(messages, rules)
        .groupBy("position")
        .agg(count("*").alias("fired"))
    )


def compute_rule_funnel(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the rows remaining after each successive condition of each rule."""
    steps = (
        "after_forward_1",
        "after_forward_2",
        "after_forward_3",
        "after_backward",
        "fired",
    )
    bits = list(FAILURE_BITS.values())
    step_counts = [
        count_if(col("failures").bitwiseAND(sum(bits[:index])) == 0).alias(step)
        for index, step in enumerate(steps)
    ]
    return rules.for_each(
        _compute_failure_bitmasks(messages, rules).groupBy("position").agg(*step_counts)
    )


def find_near_misses(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the distinct messages that match a rule's first pattern and fail exactly one other condition."""
    failed_test = coalesce(
        *(when(col("failures") == bit, name) for name, bit in FAILURE_BITS.items())
    )
    return (
        _compute_failure_bitmasks(messages, rules)
        .filter(bit_count("failures") == 1)
        .select(
            "row_key",
            "msg",
            rules.attribute("rule_id").alias("rule_id"),
            failed_test.alias("failed_test"),
        )
        .distinct()
    )


def extract_match_evidence(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """For each hit, return the text matched by the rule's first pattern and its 1-based code point offset."""
    cases = "".join(
        f"WHEN position = {rule.position} THEN {first_match(rule.forward[0])} "
        for rule in rules
    )
    match = expr(
        f"CASE {cases} WHEN true THEN CAST(NULL AS STRUCT<start: INT, text: STRING>) END"
    )
    matched = with_match_columns(
        explode_fired_rules(messages, rules), rules.patterns
    ).withColumn("match", match)
    return matched.select(
        "row_key",
        rules.attribute("rule_id").alias("rule_id"),
        col("match.start").alias("match_start"),
        col("match.text").alias("matched_text"),
    )


def measure_regex_load(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the rows and characters on which each rule's forward patterns need regex evaluation.

    A rule that searches far more rows than it fires on can be made cheaper by requiring a more selective literal.
    """
    searched_exprs = (
        f"IF({is_opened(rule)} AND {build_prefilter_condition(*rule.forward)}, {rule.position}, NULL)"
        for rule in rules
        if get_residual_patterns(*rule.forward)
    )
    was_searched = array_contains("searched", col("position"))
    counts = (
        with_match_columns(with_fired_rules(messages.dropna(subset="msg"), rules), ())
        .withColumn("searched", array_compact(_typed_array(searched_exprs, "int")))
        .withColumn("position", explode(array_union("searched", "fired")))
        .groupBy("position")
        .agg(
            count_if(was_searched).alias("searched_rows"),
            F.sum(when(was_searched, length("msg"))).alias("searched_characters"),
            count_if(array_contains("fired", col("position"))).alias("fired"),
        )
    )
    return rules.for_each(counts)


def measure_dialect_drift(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """For each rule and pattern, count the job's matches, plain SQL's matches and the rows where they disagree."""
    slots = [
        (rule.rule_id, slot, pattern)
        for rule in rules
        for slot, pattern in rule.patterns.items()
    ]
    pattern_ids = {pattern: index for index, pattern in enumerate(rules.patterns)}

    def build_comparison_expr(pattern: str) -> str:
        bitmask = f"IF({found(pattern)}, 1, 0) + IF({found(pattern, python_reading=False)}, 2, 0)"
        return f"IF({build_prefilter_condition(pattern)}, struct({pattern_ids[pattern]}, {bitmask}), NULL)"

    is_job_match, is_sql_match = (col("bits").bitwiseAND(bit) > 0 for bit in (1, 2))
    counts = (
        with_match_columns(messages, rules.patterns)
        .select(
            inline(
                array_compact(
                    _typed_array(
                        map(build_comparison_expr, pattern_ids),
                        "struct<number:int,bits:int>",
                    )
                )
            )
        )
        .groupBy("number")
        .agg(
            count_if(is_job_match).alias("job_matches"),
            count_if(is_sql_match).alias("sql_matches"),
            count_if(is_job_match != is_sql_match).alias("differing"),
        )
    )
    rows = ((rule_id, slot, pattern_ids[pattern]) for rule_id, slot, pattern in slots)
    slots_df = create_literal_df(
        messages.sparkSession, rows, "rule_id string, slot string, number int"
    )
    return slots_df.join(counts, "number", "left").drop("number").fillna(0)


def measure_exclusion_effect(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """For each term of each backward pattern, count the candidates it blocks and those that only it blocks."""
    terms_by_rule = {
        rule: split_alternatives(rule.backward)
        for rule in rules
        if rule.backward is not None
    }

    def build_candidate_expr(rule: Rule) -> str:
        flags, terms = terms_by_rule[rule]
        blocking_terms = ", ".join(
            f"IF({found(flags + term)}, {term_no}, NULL)"
            for term_no, term in enumerate(terms, 1)
        )
        result_struct = (
            f"struct({rule.position}, array_compact(array(0, {blocking_terms})))"
        )
        return f"IF({found(*rule.forward)}, {result_struct}, NULL)"

    term_patterns = [
        flags + term for flags, terms in terms_by_rule.values() for term in terms
    ]
    candidates = array_compact(
        _typed_array(
            map(build_candidate_expr, terms_by_rule),
            "struct<position:int,terms:array<int>>",
        )
    )
    # Term 0 is a sentinel for the candidate itself, so one aggregation counts both candidates and terms.
    counts = (
        with_match_columns(messages, rules.patterns + term_patterns)
        .select(inline(candidates))
        .withColumn("term_no", explode("terms"))
        .groupBy("position", "term_no")
        .agg(
            struct(
                count("*").alias("rows"), count_if(size("terms") == 2).alias("alone")
            ).alias("counts")
        )
        .groupBy("position")
        .agg(
            map_from_entries(collect_list(struct("term_no", "counts"))).alias("counts")
        )
    )
    rows = (
        (rule.position, rule.rule_id, term_no, term)
        for rule, (_, terms) in terms_by_rule.items()
        for term_no, term in enumerate(terms, 1)
    )
    terms_df = create_literal_df(
        messages.sparkSession,
        rows,
        "position int, rule_id string, term_no int, term string",
    )
    term_counts = try_element_at("counts", "term_no")
    return (
        terms_df.join(counts, "position", "left")
        .select(
            "rule_id",
            "term_no",
            "term",
            try_element_at("counts", lit(0))["rows"].alias("candidates"),
            term_counts["rows"].alias("blocked"),
            term_counts["alone"].alias("blocked_alone"),
        )
        .fillna(0)
    )


def compute_rule_overlap(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the pairs of rules that fire on the same rows, with their Jaccard similarity and set relation.

    Pairs are generated from the distinct combinations of fired rules rather than from individual messages.
    """
    rule_ids = transform("fired", lambda position: rules.attribute("rule_id", position))
    pairs = (
        _count_rule_combinations(messages, rules)
        .select("rows", rule_ids.alias("names"))
        .withColumn("rule_a", explode("names"))
        .withColumn("rule_b", explode("names"))
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("rows").alias("both_rows"))
    )
    # A rule's self-pair has its highest co-occurrence count, so the maximum is the rule's total row count.
    pairs_with_totals = pairs.selectExpr(
        "*", "max(both_rows) OVER (PARTITION BY rule_a) AS a_rows"
    ).selectExpr("*", "max(both_rows) OVER (PARTITION BY rule_b) AS b_rows")
    a_rows = col("a_rows")
    b_rows = col("b_rows")
    both_rows = col("both_rows")
    relation = (
        when((both_rows == a_rows) & (both_rows == b_rows), "same")
        .when(both_rows == a_rows, "a_within_b")
        .when(both_rows == b_rows, "b_within_a")
        .otherwise("partial")
    )
    jaccard = both_rows / (a_rows + b_rows - both_rows)
    return pairs_with_totals.filter(col("rule_a") < col("rule_b")).select(
        "rule_a",
        "rule_b",
        a_rows,
        b_rows,
        both_rows,
        jaccard.alias("jaccard"),
        relation.alias("relation"),
    )


def compute_rule_ablation(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """For each rule, count the rows and labels that would be lost if it never fired.

    Suppressing a rule can only stop other rules from firing, so the cascade is replayed on each distinct
    combination of fired rules without re-evaluating any patterns.
    """
    label_count = size(array_remove(label_pieces(rules), ""))
    ablations = _count_rule_combinations(messages, rules).select(
        "rows",
        label_count.alias("before"),
        col("fired").alias("normally"),
        explode("fired").alias("position"),
    )
    replayed = apply_rule_cascade(
        ablations,
        rules,
        lambda rule: f"position != {rule.position} AND array_contains(normally, {rule.position})",
    ).withColumn("after", label_count)
    row_count = col("rows")
    lost_labels = col("before") - col("after")
    losses = replayed.groupBy("position").agg(
        F.sum(row_count).alias("fired"),
        F.sum(when(lost_labels > 0, row_count)).alias("changed_rows"),
        F.sum(when((lost_labels > 0) & (col("after") == 0), row_count)).alias(
            "emptied_rows"
        ),
        F.sum(lost_labels * row_count).alias("lost_labels"),
    )
    return rules.for_each(losses)


def find_label_changes(
    messages: DataFrame, old_rules: RuleSet, new_rules: RuleSet
) -> DataFrame:
    """Return the distinct messages whose labels differ between two rule sets. Only changed rows are shuffled.

    Most level-1 patterns are unchanged between releases, so their match results are reused.
    """
    old_level1_positions = {
        (rule.forward, rule.backward): rule.position
        for rule in old_rules
        if rule.level == 1
    }

    def build_predicate(rule: Rule) -> str:
        position = old_level1_positions.get((rule.forward, rule.backward))
        return (
            passes_patterns(rule)
            if position is None
            else f"array_contains(fired_before, {position})"
        )

    def get_sorted_labels(rules: RuleSet, fired_col: str) -> Column:
        return sort_array(array_remove(label_pieces(rules, fired_col), ""))

    baseline = with_fired_rules(messages, old_rules).withColumnRenamed(
        "fired", "fired_before"
    )
    comparison = apply_rule_cascade(
        with_match_columns(baseline, new_rules.patterns), new_rules, build_predicate
    ).select(
        "row_key",
        "msg",
        get_sorted_labels(old_rules, "fired_before").alias("old"),
        get_sorted_labels(new_rules, "fired").alias("new"),
    )
    old_labels = col("old")
    new_labels = col("new")
    changed = comparison.filter(old_labels != new_labels).distinct()
    return changed.select(
        "row_key",
        "msg",
        format_labels(old_labels).alias("old_labels"),
        format_labels(new_labels).alias("new_labels"),
        format_labels(array_except(new_labels, old_labels)).alias("gained"),
        format_labels(array_except(old_labels, new_labels)).alias("lost"),
    )


def _compute_failure_bitmasks(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Return one row per message and rule whose first pattern matches, with its ``failures`` bitmask."""

    def build_bitmask_expr(rule: Rule) -> str:
        first, second, third = (found(pattern) for pattern in rule.forward)
        backward = "false" if rule.backward is None else found(rule.backward)
        failure_conditions = {
            "forward_2": f"NOT {second}",
            "forward_3": f"NOT {third}",
            "backward": backward,
        }
        bitmask = " + ".join(
            f"IF({condition}, {FAILURE_BITS[name]}, 0)"
            for name, condition in failure_conditions.items()
        )
        return f"IF({first}, {bitmask}, NULL)"

    evaluated = with_match_columns(messages, rules.patterns).withColumn(
        "tested", _typed_array(map(build_bitmask_expr, rules), "int")
    )
    opener_fired = arrays_overlap(
        "fired", rules.attribute("openers", data_type="array<int>")
    )
    parent_failed = (rules.attribute("level", data_type="int") == 2) & ~opener_fired
    return (
        apply_rule_cascade(
            evaluated, rules, lambda rule: f"tested[{rule.position}] = 0"
        )
        .select(
            "row_key",
            "msg",
            "fired",
            posexplode_outer("tested").alias("position", "failures"),
        )
        .filter(col("failures").isNotNull())
        .withColumn(
            "failures",
            col("failures") + when(parent_failed, FAILURE_BITS["parent"]).otherwise(0),
        )
    )


def _count_rule_combinations(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the ``rows`` for each distinct combination of ``fired`` rules."""
    return (
        with_fired_rules(messages, rules).groupBy("fired").agg(count("*").alias("rows"))
    )


def _typed_array(expressions: Iterable[str], element_type: str) -> Column:
    return expr(f"CAST(array({', '.join(expressions)}) AS ARRAY<{element_type}>)")
