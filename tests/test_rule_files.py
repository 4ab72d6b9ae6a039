"""Parsing and validation of hand-edited rule files. The invalid lines are synthetic test data."""

from collections import Counter

import pytest
from pyspark.errors import IllegalArgumentException

from rulesieve.functions.literals import create_literal_df
from rulesieve.functions.patterns import get_compile_error
from rulesieve.operators import rule_checks
from rulesieve.plans.trials import try_draft
from rulesieve.queries import rule_files
from rulesieve.session import session_settings
from rulesieve.sources.label_codes import read_label_codes, write_label_codes
from rulesieve.sources.rule_files import (
    BYTE_ORDER_MARK,
    parse_rule_text,
    read_rule_file,
    write_rule_file,
)
from rulesieve.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    make_df,
    message,
    read_records,
    rows,
    make_rule,
    make_rule_table,
    make_rule_text,
    run_equivalent_sql,
)

DRAFT_RULES_TEXT = make_rule_text(
    make_rule("sound", "a"),
    "too\tfew",
    "",
    make_rule("flag", "a", is_active="yes"),
    make_rule("level", "a", rule_level=3),
    make_rule("empty", "a", second=""),
    make_rule("twice", "a"),
    make_rule("twice", "a", rule_level=3),
    make_rule("orphan", "(", parent="off"),
    make_rule("off", "(", is_active=0),
    make_rule("java_only", "(?<=a{1,2})a"),
    make_rule("below_dropped", "a", parent="java_only"),
    make_rule("further_below", "a", parent="below_dropped"),
    make_rule("cycle", "a", parent="cycle", label="sound"),
    make_rule("child", "b", parent="cycle"),
)


def test_rule_table_round_trips_through_multi_split_file(spark, workspace, small_dir):
    rules_df = read_table(spark, small_dir, "label_rules")
    path = workspace.path("rules.tsv")
    write_rule_file(rules_df, path)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded_df = read_rule_file(spark, path).rules
    assert (
        loaded_df.orderBy("line_no").drop("line_no").collect()
        == rules_df.orderBy("id").collect()
    )
    assert sorted(rows(loaded_df, "line_no")) == [
        (i + 2,) for i in range(rules_df.count())
    ]


def test_parser_preserves_raw_strings_and_nulls_invalid_integers(spark):
    text = BYTE_ORDER_MARK + make_rule_text(
        make_rule(
            "r", ' "a\\', id="+1", rule_level="１", is_active=2**31, update_time="t"
        )
    )
    (parsed_rule,) = parse_rule_text(spark, text.replace("\n", "\r\n")).rules.collect()
    assert (parsed_rule.level_1_forward_rule_content, parsed_rule.update_time) == (
        ' "a\\',
        "t",
    )
    assert (
        parsed_rule.id,
        parsed_rule.rule_level,
        parsed_rule.is_active,
        parsed_rule.ext_info,
    ) == (None, None, None, None)


@pytest.mark.parametrize("text", ["", "id\trule_id\n", "\n" + make_rule_text()])
def test_parser_requires_complete_header_on_first_line(spark, text):
    with pytest.raises(ValueError, match="first line"):
        parse_rule_text(spark, text)


def test_lint_reports_all_errors(spark):
    expected = [
        (3, "cell_count"),
        (5, "bad_flag"),
        (6, "bad_level"),
        (7, "empty_cell"),
        (8, "repeated_id"),
    ]
    expected += [(9, "bad_level"), (10, "no_parent"), (10, "bad_pattern")]
    assert rows(
        rule_checks.lint_rule_file(parse_rule_text(spark, DRAFT_RULES_TEXT))
    ) == Counter(expected)


def test_draft_trial_drops_invalid_rules(spark, workspace):
    source_df = make_df(
        spark,
        "sms_messages",
        [message("ab", the_date=None), message("a"), message("b"), message(None)],
    )
    hits_df = try_draft(
        source_df,
        parse_rule_text(spark, DRAFT_RULES_TEXT),
        workspace.table("hits"),
        workspace.table("dropped"),
    )
    assert rows(hits_df, "rule_hit") == Counter([("child,sound",), ("sound",)])
    assert dict(
        spark.table(workspace.table("dropped")).select("line_no", "reason").collect()
    ) == {
        3: "cell_count",
        7: "empty_cell",
        8: "repeated_id",
        10: "no_parent,bad_pattern,not_portable",
        12: "not_portable",
        13: "parent_dropped",
        14: "parent_dropped",
    }


def test_stored_draft_labels_match_brute_force(spark, small_dir):
    def is_valid_java_regex(pattern):
        try:
            return spark._jvm.java.util.regex.Pattern.compile(pattern) is not None
        except IllegalArgumentException:
            return False

    def is_valid_rule(rule):
        patterns = brute_force.patterns(rule)
        is_complete_and_unique = (
            all([rule["rule_id"], rule["class_label_en"], *patterns])
            and rule_id_counts[rule["rule_id"]] == 1
        )
        return is_complete_and_unique and all(
            "&&" not in pattern
            and not get_compile_error(pattern)
            and is_valid_java_regex(pattern)
            for pattern in patterns
        )

    columns, loaded_rows = run_equivalent_sql(rule_files.rule_file_load, small_dir)
    draft_rules = [
        dict(zip(columns, values, strict=True), id=values[0]) for values in loaded_rows
    ]
    rule_id_counts = Counter(
        rule["rule_id"] for rule in draft_rules if rule["is_active"] == 1
    )
    valid_rules = list(filter(is_valid_rule, brute_force.get_active_rules(draft_rules)))
    for _ in draft_rules:
        valid_ids = {rule["rule_id"] for rule in valid_rules}
        valid_rules = [
            rule
            for rule in valid_rules
            if rule["rule_level"] == 1 or rule["upper_id"] in valid_ids
        ]
    labelled_rows = (
        (row, brute_force.rule_hit(valid_rules, row["msg"]))
        for row in read_records(small_dir, "sms_messages")
    )
    expected = Counter(
        (row["row_key"], row["file_no"], labels)
        for row, labels in labelled_rows
        if labels
    )
    assert rows(rule_files.draft_rules_trial(spark, small_dir)) == expected


def test_ancestry_resolves_deep_broken_and_cyclic_chains(spark):
    chained_rules = [
        make_rule(f"c{depth}", "a", parent=f"c{depth - 1}" if depth else None)
        for depth in range(20)
    ]
    parent_by_rule = {
        "lost": "nobody",
        "below_lost": "lost",
        "x": "y",
        "y": "x",
        "into_cycle": "x",
    }
    draft = parse_rule_text(
        spark,
        make_rule_text(
            *chained_rules,
            *(
                make_rule(rule_id, "a", parent=parent_id)
                for rule_id, parent_id in parent_by_rule.items()
            ),
        ),
    )
    expected = [(f"c{depth}", "rooted", "c0", depth) for depth in range(20)]
    expected += [
        (rule_id, "broken" if "lost" in rule_id else "cyclic", None, None)
        for rule_id in parent_by_rule
    ]
    assert rows(rule_checks.resolve_ancestry(draft.rules)) == Counter(expected)


def test_child_rules_without_earlier_reachable_parent_are_unreachable(spark):
    parent_by_rule = {
        "early": "late",
        "after_early": "early",
        "late": "top",
        "top": None,
        "lost": "nobody",
    }
    order_df = rule_checks.compute_evaluation_order(
        make_rule_table(
            spark,
            *(
                make_rule(rule_id, "a", parent=parent_id)
                for rule_id, parent_id in parent_by_rule.items()
            ),
        )
    )
    assert sorted(rows(order_df, "run_order", "rule_id", "openers", "reachable")) == [
        (1, "top", None, True),
        (2, "early", "", False),
        (3, "after_early", "early", False),
        (4, "late", "top", True),
        (5, "lost", "", False),
    ]


def test_portability_verdicts_and_rewrites(spark):
    patterns = {
        "same": "借款|贷款",
        "broken": "(",
        "python_only": "^a{,2}$",
        "sql_only": r"\p{L}",
        "digits": r"^\d$",
    }
    draft = parse_rule_text(
        spark,
        make_rule_text(
            *(
                make_rule(rule_id, pattern, "a", "a")
                for rule_id, pattern in patterns.items()
            )
        ),
    )
    flagged_rules = {
        row.rule_id: row
        for row in rule_checks.check_pattern_portability(draft.rules).collect()
    }
    expected_verdicts = {
        "broken": "broken",
        "python_only": "python_only",
        "sql_only": "sql_only",
        "digits": "reads_differently",
    }
    assert {
        rule_id: row.verdict for rule_id, row in flagged_rules.items()
    } == expected_verdicts

    cases = [
        ("python_only", "aa", True),
        ("python_only", "aaa", False),
        ("digits", "７", True),
    ]
    rewritten_cases = (
        (flagged_rules[rule_id].sql_rewrite, text, expected)
        for rule_id, text, expected in cases
    )
    cases_df = create_literal_df(
        spark, rewritten_cases, "rewrite string, text string, expected boolean"
    )
    assert cases_df.filter("(text RLIKE rewrite) != expected").isEmpty()


def test_label_codes_round_trip(spark, workspace):
    codes = {"otp": "x0", 'a "quoted".name\\': "x1", "标签😀\x7f": "x\n2", "": "x3"}
    write_label_codes(spark, workspace.path("codes.toml"), codes)
    assert read_label_codes(spark, workspace.path("codes.toml")) == codes
