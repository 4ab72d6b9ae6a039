"""Reports that SQL cannot state, checked against brute force."""

import math
import re
from collections import Counter, defaultdict

import pytest

from rulesieve.operators import rule_diagnostics, sampling
from rulesieve.queries import inputs, rule_reports
from tests import brute_force
from tests.helpers import make_df, message, read_records, rows, make_rule, rule_set


def load_active_rules(data_dir):
    return brute_force.get_active_rules(read_records(data_dir, "label_rules"))


@pytest.fixture(scope="module")
def rules(odd_dir):
    return load_active_rules(odd_dir)


@pytest.fixture(scope="module")
def messages(odd_dir):
    return read_records(odd_dir, "sms_messages")


def test_match_evidence(spark, odd_dir, rules, messages):
    expected = Counter()
    for row in messages:
        for fired in brute_force.get_fired_rules(rules, row["msg"]):
            match = re.search(brute_force.patterns(fired)[0], row["msg"])
            expected[
                row["row_key"], fired["rule_id"], match.start() + 1, match.group()
            ] += 1
    assert rows(rule_reports.rule_match_evidence(spark, odd_dir)) == expected


@pytest.mark.parametrize("pattern", ["a+", "(?:a|b)+"])
def test_evidence_counts_an_emoji_once_in_java_and_in_python(spark, pattern):
    texts = make_df(spark, "sms_messages", map(message, ["😀\naa", "x", None]))
    evidence = rule_diagnostics.extract_match_evidence(
        texts, rule_set(spark, make_rule("r", pattern))
    )
    assert rows(evidence) == {("k", "r", 3, "aa"): 1}


def test_search_load_counts_the_texts_that_no_word_rules_out(spark):
    table = [
        make_rule("words", "a|b"),
        make_rule("screened", r"a\d"),
        make_rule("bare", r"\d"),
        make_rule("child", "$", parent="screened"),
    ]
    texts = make_df(
        spark, "sms_messages", map(message, ["a1", "aaa", "b", "1234", None])
    )
    assert sorted(
        rows(rule_diagnostics.measure_regex_load(texts, rule_set(spark, *table)))
    ) == [
        ("bare", 4, 10, 2),
        ("child", 1, 2, 1),
        ("screened", 2, 5, 1),
        ("words", 0, 0, 3),
    ]


def test_dialect_drift(spark, odd_dir, rules, messages):
    def as_sql_reads_it(pattern):
        in_sql = {
            ".": r"[^\n\r\x85\u2028\u2029]",
            "$": r"(?=(?:\r\n|[\n\r\x85\u2028\u2029])?\Z)",
        }
        return "(?a)" + re.sub(
            r"\\.|\[.*?\]|[.$]", lambda part: in_sql.get(part[0], part[0]), pattern
        )

    def finds(pattern):
        return {
            at
            for at, row in enumerate(messages)
            if row["msg"] is not None and re.search(pattern, row["msg"])
        }

    expected = Counter()
    for running in rules:
        for slot, pattern in zip(
            ("forward_1", "forward_2", "forward_3", "backward"),
            brute_force.patterns(running),
        ):
            if (slot, pattern) != ("backward", "."):
                job = finds(pattern)
                sql = finds(as_sql_reads_it(pattern))
                expected[
                    running["rule_id"], slot, len(job), len(sql), len(job ^ sql)
                ] += 1
    assert any(differing for *_, differing in expected)
    assert rows(rule_reports.rule_dialect_drift(spark, odd_dir)) == expected


def test_drift_of_patterns_that_java_cannot_run_on_long_texts(spark):
    table = rule_set(
        spark,
        make_rule("repeated", r"您(?:.|\n)*元"),
        make_rule("conditional", r"(您)?(?(1)\d|元)$"),
    )
    long = ["您" + f"闲{line_end}" * 4_500 + "元" for line_end in "\n\r"]
    texts = make_df(spark, "sms_messages", map(message, [*long, "您７"]))
    drift = (
        rule_diagnostics.measure_dialect_drift(texts, table)
        .filter("slot = 'forward_1'")
        .drop("slot")
    )
    assert sorted(rows(drift)) == [("conditional", 3, 2, 1), ("repeated", 2, 1, 1)]


def test_exclusion_terms_block_alone_or_together(spark):
    table = rule_set(
        spark,
        make_rule("r", "a", backward="(?i)x|[y|]|q|q"),
        make_rule("idle", "z", backward="x"),
        make_rule("s", "a"),
    )
    texts = make_df(
        spark,
        "sms_messages",
        map(message, ["a", "aX", "aX", "axy", "a|", "aq", "x", None]),
    )
    assert sorted(rows(rule_diagnostics.measure_exclusion_effect(texts, table))) == [
        ("idle", 1, "x", 0, 0, 0),
        ("r", 1, "x", 6, 3, 2),
        ("r", 2, "[y|]", 6, 2, 1),
        ("r", 3, "q", 6, 1, 0),
        ("r", 4, "q", 6, 1, 0),
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_cover_order_is_the_greedy_one(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rules = load_active_rules(data_dir)
    with_phone = [
        row for row in read_records(data_dir, "sms_messages") if row["mobile_id"]
    ]
    reach = defaultdict(set)
    for row in with_phone:
        for fired in brute_force.get_fired_rules(rules, row["msg"]):
            reach[fired["rule_id"]].add(row["mobile_id"])
    expected, covered, phones = [], set(), len({row["mobile_id"] for row in with_phone})
    while gains := {
        name: len(reached - covered)
        for name, reached in sorted(reach.items())
        if reached - covered
    }:
        best = max(gains, key=gains.get)
        covered |= reach[best]
        expected.append(
            (
                len(expected) + 1,
                best,
                gains[best],
                len(covered),
                round(len(covered) / phones, 9),
            )
        )
    assert rows(rule_reports.rule_cover_order(spark, data_dir)) == Counter(expected)


def test_the_sample_per_label_does_not_depend_on_the_order_of_rows(
    spark, odd_dir, rules, messages
):
    populations = defaultdict(set)
    for key, text in brute_force.get_distinct_texts(messages):
        for label in brute_force.parse_labels(brute_force.rule_hit(rules, text)):
            populations[label].add((key, text))
    drawn = rows(rule_reports.review_sample(spark, odd_dir, per_label=5))
    for label, population in populations.items():
        picks = sorted(pick[1:] for pick in drawn.elements() if pick[0] == label)
        assert [pick[:2] for pick in picks] == [
            (at + 1, len(population)) for at in range(min(5, len(population)))
        ]
        assert len({pick[2:] for pick in picks} & population) == len(picks)
    reordered = make_df(spark, "sms_messages", messages[::-1] * 2).repartition(5)
    assert (
        rows(
            sampling.sample_per_label(
                reordered, inputs.rules(spark, odd_dir), 5, seed=0
            )
        )
        == drawn
    )


def test_sampled_rates_are_near_the_true_counts(spark, medium_dir):
    rules = load_active_rules(medium_dir)
    texts = (row["msg"] for row in read_records(medium_dir, "sms_messages"))
    true = Counter(
        fired["rule_id"]
        for text in texts
        for fired in brute_force.get_fired_rules(rules, text)
    )
    estimates = rule_reports.sampled_rule_rates(spark, medium_dir).collect()
    assert len(estimates) == len(rules)
    for rule_id, sample_hits, estimated_hits in estimates:
        assert estimated_hits == 10 * sample_hits
        assert abs(estimated_hits - true[rule_id]) <= (
            50 + 16 * math.sqrt(true[rule_id]) if true[rule_id] else 0
        )
