"""Tests for the built-in queries using small synthetic datasets and hand-computed expected results."""

import math
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from rulesieve.operators.cohorts import Cohort
from rulesieve.plans.deliveries import deliver_stepped
from rulesieve.queries import (
    deliveries,
    labelling,
    monitoring,
    rule_files,
    rule_reports,
)
from rulesieve.sinks.partitioned import get_or_create_result_table
from rulesieve.sources.tables import table_path
from tests.helpers import make_df, make_hit, message, rows, make_rule, make_rule_text
from tests.odd_tables import write_with_reference_schema


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Run a query on tables passed as keyword arguments and return its rows. Tables persist across calls."""

    def run_query(query, *args, **tables):
        for name, records in tables.items():
            write_with_reference_schema(
                small_dir, name, records, table_path(str(tmp_path), name)
            )
        return rows(query(spark, str(tmp_path), *args))

    return run_query


def assign_rule_ids(*rules):
    return [{"id": rule_id, **fields} for rule_id, fields in enumerate(rules, 1)]


def make_cohort_member(mobile_id, back_date, pt="c"):
    return {"mobile_id": mobile_id, "back_date": back_date, "pt": pt}


def make_expected_rows(*records):
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in records
    )


HIERARCHICAL_RULES = assign_rule_ids(
    make_rule("a", "a", label="x"),
    make_rule("b", "b", backward="n|m", label="x"),
    make_rule("c", "c", "d", parent="a"),
)
SAMPLE_MESSAGES = [
    message(text, row_key=text)
    for text in ("a", "ab", "acd", "bcd", "bn", "cd", "ac", "c")
]


def test_rule_reports_when_two_rules_enable_same_child_rule(run):
    ablation = run(
        rule_reports.rule_ablation,
        label_rules=HIERARCHICAL_RULES,
        sms_messages=SAMPLE_MESSAGES,
    )
    assert ablation == make_expected_rows(
        ("a", 4, 3, 3, 4), ("b", 2, 1, 1, 2), ("c", 2, 2, 0, 2)
    )
    assert run(rule_reports.rule_near_misses) == make_expected_rows(
        ("bn", "bn", "b", "backward"),
        ("cd", "cd", "c", "parent"),
        ("ac", "ac", "c", "forward_2"),
    )
    assert run(rule_reports.rule_overlap) == make_expected_rows(
        ("a", "b", 4, 2, 1, 0.2, "partial"),
        ("a", "c", 4, 2, 1, 0.2, "partial"),
        ("b", "c", 2, 2, 1, 1 / 3, "partial"),
    )
    assert run(rule_reports.exclusion_term_effect) == make_expected_rows(
        ("b", 1, "n", 3, 1, 1), ("b", 2, "m", 3, 0, 0)
    )
    assert run(rule_reports.rule_search_load) == make_expected_rows(
        ("a", 0, 0, 4), ("b", 0, 0, 2), ("c", 0, 0, 2)
    )


def test_evaluation_order_and_reachability_of_long_chain_with_sparse_ids(run):
    chain = [make_rule("r0", "a", id=9_000_000)]
    chain += [
        make_rule(f"r{n}", "a", parent=f"r{n - 1}", id=700 * n - 5_000)
        for n in range(1, 40)
    ]
    unreachable_rules = [
        make_rule("early", "a", parent="r39", id=-9_000),
        make_rule("below", "a", parent="early", id=10**12),
    ]
    evaluation_order = run(
        rule_files.rule_evaluation_order, label_rules=chain + unreachable_rules
    )
    actual = {row[0]: (row[1], row[-2], row[-1]) for row in evaluation_order}
    expected = {f"r{n}": (n + 2, f"r{n - 1}", True) for n in range(1, 40)}
    assert actual == expected | {
        "r0": (1, None, True),
        "early": (2, "", False),
        "below": (42, "early", False),
    }


def test_leakage_audit_at_lookback_window_boundaries(run):
    # The 220-day lookback window ending on 10 November starts on 5 April, so May through November are delivered.
    days = [
        "2021-04-04",
        "2021-04-05",
        "2021-4-30",
        "2021-05-01",
        "2021-11-10",
        "2021-11-11",
        "2021-12-01",
    ]
    tables = {
        "master_hits": [make_hit("p", day) for day in days],
        "cohort_members": [make_cohort_member("p", "2021-11-10")] * 2,
    }
    assert run(deliveries.cohort_leakage_audit, **tables) == make_expected_rows(
        ("c", 3, 4, 1, 2)
    )


def test_delivery_reconciliation_compares_rows_ignoring_label_order(run):
    actual = run(
        deliveries.cohort_delivery_reconcile,
        master_hits=[make_hit("p", rule_hit="a,b")] * 2 + [make_hit("other")],
        customer_hits=[
            make_hit("p", file_no="c", rule_hit="b,,a"),
            make_hit("p", "2021-10-01", "c"),
            make_hit("p", file_no="gone"),
        ],
        cohort_members=[make_cohort_member("p", "2021-11-10", "c_add")],
    )
    assert actual == make_expected_rows(
        ("c", "2021-11", 1, 2, 1, 0),
        ("c", "2021-10", 1, 0, 0, 1),
        ("gone", "2021-11", 1, 0, 0, 1),
    )


def test_information_value_counts_cases_without_the_label(run):
    hits = [make_hit("bad", "2021-01-01", rule_hit="loan")] * 4 + [
        make_hit("bad", "2021-03-02", rule_hit="arrears")
    ]
    members = [
        *(
            make_cohort_member(mobile_id, "2021-01-01")
            for mobile_id in ("bad", "good", "quiet")
        ),
        make_cohort_member("too recent", "2021-01-02"),
    ]
    woe_without_loans = math.log((1 / 4) / (5 / 6))
    woe_with_loans = math.log((3 / 4) / (1 / 6))
    information_value = woe_without_loans * (1 / 4 - 5 / 6) + woe_with_loans * (
        3 / 4 - 1 / 6
    )
    assert run(
        deliveries.label_information_value, master_hits=hits, cohort_members=members
    ) == make_expected_rows(
        ("c", "loan", 0, 0, 2, woe_without_loans, information_value),
        ("c", "loan", 3, 1, 0, woe_with_loans, information_value),
    )


def test_stepped_delivery_writes_months_table(spark, workspace):
    target = get_or_create_result_table(spark, workspace.table("customer"))
    cohort = Cohort.of(
        make_df(spark, "cohort_members", [make_cohort_member("p", "2021-03-10")]),
        days=45,
    )
    deliver_stepped(
        make_df(
            spark,
            "master_hits",
            [make_hit("p", "2021-2-1"), make_hit("p", "2021-03-01")],
        ),
        cohort,
        "c",
        target,
    )
    assert rows(spark.table(f"{target.name}_months")) == make_expected_rows(
        ("2021-01", "c"), ("2021-02", "c")
    )
    assert rows(target.read(), "the_date") == make_expected_rows(("2021-2-1",))


def test_freshness_report_classifies_late_on_time_and_open_arrivals(run):
    hours_by_stage = {"landed": (0, 2, 5), "failed": (1, 1, 6), "finished": (4,)}
    entries = [
        (stage, hour) for stage in hours_by_stage for hour in hours_by_stage[stage]
    ]
    log = [
        make_hit("", stage=stage, logged_at=datetime(2021, 11, 12, hour, tzinfo=UTC))
        for stage, hour in entries
    ]
    report = run(
        monitoring.freshness_report, batch_log=log, sms_messages=[message("a")] * 2
    )
    assert {row[2].hour: row[4:] for row in report} == {
        0: (14_400, "late", 1, 2),
        2: (7_200, "on_time", 0, 2),
        5: (None, "open", 1, 2),
    }


def test_drift_compares_only_consecutive_months(run):
    hits = [make_hit("p", "2021-01-05", rule_hit="a")] * 2
    hits += [make_hit("p", day, rule_hit="a,b") for day in ("2021-2-5", "2021-04-05")]
    psi_a = -0.25 * math.log(0.5 / 0.75)
    psi_b = 0.25 * math.log(0.5 / 0.25)
    assert run(monitoring.label_mix_drift, master_hits=hits) == make_expected_rows(
        ("2021-02", "a", 1, 2, psi_a, psi_a + psi_b),
        ("2021-02", "b", 1, 0, psi_b, psi_a + psi_b),
    )


def test_episodes_and_transitions_at_gap_thresholds(run):
    hits = [
        make_hit("p", day, rule_hit="a")
        for day in ("2021-01-01", "2021-1-1", "2021-01-15", "2021-01-30")
    ]
    assert run(
        monitoring.label_episodes,
        master_hits=[*hits, make_hit("p", "2021-02-14", rule_hit="b"), make_hit("")],
    ) == make_expected_rows(
        ("p", "a", date(2021, 1, 1), date(2021, 1, 15), 2, 3),
        ("p", "a", date(2021, 1, 30), date(2021, 1, 30), 1, 1),
        ("p", "b", date(2021, 2, 14), date(2021, 2, 14), 1, 1),
    )
    transitions = run(monitoring.label_transitions)
    assert transitions == make_expected_rows(
        ("a", "a", 3, 2, 1, 14.5, 2 / 3), ("a", "b", 3, 2, 1, 22.5, 2 / 3)
    )


def test_volume_alerts_detect_drop_and_surge(run):
    baseline_hits = [
        make_hit("p", str(date(2021, 1, 1) + timedelta(day)), rule_hit="falls,holds")
        for day in range(28)
    ] * 6
    last_day_hits = [
        make_hit("p", "2021-01-29", rule_hit=labels)
        for labels in ["holds,rises"] * 2 + ["rises"] * 3
    ]
    assert run(
        monitoring.label_volume_alerts, master_hits=baseline_hits + last_day_hits
    ) == make_expected_rows(
        ("falls", date(2021, 1, 29), 0, 6.0, "drop"),
        ("rises", date(2021, 1, 29), 5, 0.0, "surge"),
    )


def test_approximate_aggregates_are_exact_for_small_counts(run):
    hits = [make_hit("p")] * 2 + [make_hit("q")] * 2
    messages = [message("a", main_call_no=number) for number in ("1", "1", "2", "")]
    assert run(monitoring.approx_label_reach, master_hits=hits) == make_expected_rows(
        ("old", "2021-11", 4, 2, 2)
    )
    assert {row[2:] for row in run(monitoring.approx_hit_count_quantiles)} == {
        (2, 2, 2)
    }
    assert run(
        rule_reports.approx_heavy_senders, sms_messages=messages
    ) == make_expected_rows(("1", 2, 3), ("2", 1, 3))


def test_random_dates_job_is_deterministic_and_labels_each_date_once(run):
    messages = [
        message("a", str(date(2021, 1, 1) + timedelta(day))) for day in range(366)
    ]
    sampled_dates = run(
        labelling.random_dates_job,
        label_rules=HIERARCHICAL_RULES,
        sms_messages=messages,
        master_hits=[],
    )
    assert sorted(row[0] for row in sampled_dates) == list(range(1, 31))
    assert all(
        hit_rows == target_rows == (day >= "2021")
        for _, day, hit_rows, target_rows in sampled_dates
    )
    assert run(labelling.random_dates_job) == sampled_dates


def test_invalid_rows_are_quarantined(spark, workspace, run):
    messages = [
        message("fine"),
        message(None, "2021-02-30"),
        message("timeless", event_time=None),
    ]
    run(monitoring.source_quality_report, workspace, sms_messages=messages)
    quarantined = rows(spark.table(workspace.table("quarantine")), "msg", "reasons")
    assert quarantined == make_expected_rows(
        (None, "bad_date,null_msg"), ("timeless", "null_event_time")
    )


def test_draft_validation_flags_malformed_lines_and_invalid_or_nonportable_patterns(
    spark, workspace, run
):
    text = make_rule_text(
        make_rule("a", "a{,2}", "a", "a"), "too\tshort", make_rule("b", "(", "a", "a")
    )
    lines = [
        {"line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(text.splitlines(), 1)
    ]
    assert (
        run(rule_files.rule_file_load, workspace, draft_rule_lines=lines).total() == 2
    )
    assert rows(
        spark.table(workspace.table("misshapen_lines")), "line_no", "cell_count"
    ) == make_expected_rows((3, 2))
    assert run(rule_files.rule_file_lint) == make_expected_rows(
        (3, "cell_count"), (4, "bad_pattern")
    )
    status_by_pattern = {
        row[0]: row[5] for row in run(rule_files.pattern_portability_check)
    }
    assert status_by_pattern == {"a{,2}": "python_only", "(": "broken"}


def test_template_gap_is_reported_when_rule_matches_only_one_signature(run):
    texts = [
        "【甲】code 12",
        "【甲】code 12",
        "【甲】code ３",
        "【乙】code 345",
        "【甲】hello",
        "bye",
        None,
    ]
    rules = assign_rule_ids(make_rule("known", "甲"), make_rule("code", "code"))
    gaps = run(
        rule_reports.template_label_gaps,
        label_rules=rules,
        sms_messages=list(map(message, texts)),
    )
    assert gaps == make_expected_rows(("code #", "known", 4, 3, 0.75))


def test_label_dropouts_flag_reworded_messages_but_not_inactive_senders(run):
    def make_sender_messages(sender, the_date, **counts):
        return [
            message(text, the_date, app_name=sender)
            for text, count in counts.items()
            for _ in range(count)
        ]

    messages = (
        make_sender_messages("s", "2021-1-5", a=6, z=2)
        + make_sender_messages("s", "2021-03-05", a=1, z=11)
        + make_sender_messages("s", "bad", z=50)
    )
    messages += make_sender_messages(
        "quiet", "2021-01-05", a=30
    ) + make_sender_messages("quiet", "2021-02-05", z=4)
    messages += make_sender_messages("", "2021-01-05", a=9) + make_sender_messages(
        "", "2021-02-05", z=9
    )
    dropouts = run(
        rule_reports.sender_label_dropouts,
        label_rules=HIERARCHICAL_RULES,
        sms_messages=messages,
    )
    assert dropouts == make_expected_rows(("s", "x", "2021-03", 12, 1, 9.0))


def test_label_loss_when_deduplication_keeps_first_or_latest_record(run):
    texts_by_key = {
        "cut": ("acd", "ac"),
        "mended": (None, "a"),
        "same": ("a", "a"),
        "once": ("acd",),
    }
    messages = [
        message(text, file_no=f"f{index}", row_key=key)
        for key in texts_by_key
        for index, text in enumerate(texts_by_key[key])
    ]
    losses = run(
        monitoring.redelivery_label_loss,
        label_rules=HIERARCHICAL_RULES,
        sms_messages=messages * 2,
    )
    assert losses == make_expected_rows(("x", 4, 3, 1, 0), ("c", 2, 1, 0, 1))


def make_review_records(*reviews):
    columns = ("review_id", "row_key", "true_labels", "reviewer")
    return [
        dict(zip(columns, (review_id, *review), strict=False))
        for review_id, review in enumerate(reviews)
    ]
