"""Rule table loading and two-level rule evaluation."""

import random
from collections import Counter

import pytest

from rulesieve.operators.labelling import build_hit_rows, with_rule_hit
from rulesieve.operators.rules import InvalidRulesError
from rulesieve.queries import labelling
from rulesieve.sources import selections
from rulesieve.sources.tables import PARTITION_COLUMNS, read_table, table_path
from tests import brute_force
from tests.helpers import (
    make_df,
    message,
    get_executed_plan,
    rows,
    make_rule,
    rule_set,
    run_equivalent_sql,
)


def get_labels_by_text(spark, rules, texts):
    messages_df = make_df(spark, "sms_messages", map(message, texts))
    return dict(with_rule_hit(messages_df, rules).select("msg", "rule_hit").collect())


def test_dot_is_evaluated_as_forward_pattern_but_ignored_as_exclusion(spark):
    expected = {"x": "any", "\r": "any", "": "", "\n\n": "", None: ""}
    assert (
        get_labels_by_text(spark, rule_set(spark, make_rule("any", ".")), expected)
        == expected
    )


def test_required_newline_does_not_satisfy_dot_pattern(spark):
    expected = {"\n": "", "x\n": "broken_line"}
    assert (
        get_labels_by_text(
            spark, rule_set(spark, make_rule("broken_line", r"\n")), expected
        )
        == expected
    )


def test_level_two_rule_requires_earlier_hit_with_exact_parent_label(spark):
    rules = rule_set(
        spark,
        make_rule("too_early", "e", parent="child"),
        make_rule("child", "c", parent="parent"),
        make_rule("grandchild", "g", parent="child"),
        make_rule("parent", "p", label="trip"),
        make_rule("same_label", "s", label="trip"),
        make_rule("longer_label", "l", label="trip,rail"),
        make_rule("inactive", "(", is_active=0),
        make_rule("level_three", "c", rule_level=3),
    )
    expected = {
        "c": "",
        "pc": "child,trip",
        "sc": "child,trip",
        "lc": "rail,trip",
        "pcge": "child,grandchild,trip",
    }
    assert get_labels_by_text(spark, rules, expected) == expected
    assert [rule.rule_id for rule in rules.giving("grandchild")] == [
        "parent",
        "same_label",
        "child",
        "grandchild",
    ]


@pytest.mark.parametrize(("seed", "rule_count"), [(0, 0), (1, 8), (2, 12), (3, 40)])
def test_labels_from_random_rule_tables_match_brute_force(spark, seed, rule_count):
    rng = random.Random(seed)
    patterns = [".", ".", *"abcd", "a.c", "b|d", "^a"]
    labels = ["x", "y", "z", "x,y", "y,", ","]
    rule_records = [
        make_rule(
            f"r{i}",
            *rng.choices(patterns, k=4),
            label=rng.choice(labels),
            parent=rng.choice([None, f"r{rng.randrange(rule_count)}"]),
            id=i,
        )
        for i in range(rule_count)
    ]
    texts = {"".join(rng.choices("abcd\n", k=rng.randrange(6))) for _ in range(300)}
    expected = {
        text: brute_force.rule_hit(brute_force.get_active_rules(rule_records), text)
        for text in texts
    }
    assert get_labels_by_text(spark, rule_set(spark, *rule_records), texts) == expected


def test_labelling_handles_thousand_rules_and_deep_parent_chain(spark):
    top_level_rules = [make_rule(f"w{i}", rf"<{i}>\d") for i in range(1_000)]
    chained_rules = [
        make_rule(f"c{i}", "x", parent=f"c{i - 1}" if i else "w0") for i in range(40)
    ]
    labels = get_labels_by_text(
        spark,
        rule_set(spark, *top_level_rules, *chained_rules),
        ["<999>1<7>2<8>", "<0>1x"],
    )
    assert labels["<999>1<7>2<8>"] == "w7,w999"
    assert len(labels["<0>1x"].split(",")) == 41


@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        (make_rule("bad", "(open"), "is broken"),
        (make_rule("bad", "a", backward="(?<=a+)b"), "is broken"),
        (make_rule("bad", "a", second=""), "is empty"),
        (make_rule("bad", "a", label=""), "class_label_en is empty"),
        (make_rule("bad", "a", parent="off"), "parent off is not a running rule"),
        (make_rule("good", "b"), "same rule_id"),
    ],
)
def test_validation_error_identifies_invalid_rule(spark, faulty, complaint):
    with pytest.raises(
        InvalidRulesError, match=f"rule {faulty['rule_id']} at id 3: [^;]*{complaint}"
    ):
        rule_set(
            spark, make_rule("good", "a"), make_rule("off", "a", is_active=0), faulty
        )


def test_read_table_rejects_source_with_missing_column(spark, tmp_path):
    make_df(spark, "sms_messages", [message("a")]).drop("hashcode").write.parquet(
        table_path(tmp_path, "sms_messages")
    )
    with pytest.raises(ValueError, match="lacks the columns hashcode"):
        read_table(spark, tmp_path, "sms_messages")


@pytest.fixture(scope="module")
def partitioned_source(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned")
    partitions = [
        ("2021-11-06", "b1"),
        ("2021-11-06", "b12"),
        ("2021-11-6", "b1"),
        ("2021-12-01", "b2"),
    ]
    messages_df = make_df(
        spark, "sms_messages", (message("a1", *partition) for partition in partitions)
    )
    messages_df.write.partitionBy(*PARTITION_COLUMNS).parquet(
        table_path(data_dir, "sms_messages")
    )
    source_df = read_table(spark, data_dir, "sms_messages")
    # Corrupt a file in an unselected partition so that a run fails unless the partition is pruned.
    next(data_dir.glob("*/the_date=2021-12-01/*/*.parquet")).write_text("damaged")
    return source_df


@pytest.mark.parametrize(
    ("select", "arguments", "expected"),
    [
        (
            selections.batches_of_day,
            ("2021-11-06", "b1"),
            [("2021-11-06", "b1"), ("2021-11-06", "b12")],
        ),
        (selections.dates_matching, ("-6$",), [("2021-11-6", "b1")]),
        (selections.upload, ("b1",), [("2021-11-06", "b1"), ("2021-11-6", "b1")]),
        (selections.dated_rows_of_batch, ("b12",), [("2021-11-06", "b12")]),
        (selections.days, (["2021-11-6", "2020-01-01"],), [("2021-11-6", "b1")]),
        (selections.days, ([],), []),
        (
            selections.partitions,
            ([("2021-11-6", "b1"), ("2021-11-06b", "1")],),
            [("2021-11-6", "b1")],
        ),
    ],
)
def test_selections_prune_unselected_partitions(
    spark, partitioned_source, select, arguments, expected
):
    hits_df = build_hit_rows(
        partitioned_source.filter(select(*arguments)),
        rule_set(spark, make_rule("r", "a")),
    )
    assert rows(hits_df, *PARTITION_COLUMNS) == Counter(expected)


def test_labelling_evaluates_each_pattern_once_without_shuffle_or_python_udf(
    spark, partitioned_source
):
    plan = get_executed_plan(
        build_hit_rows(
            partitioned_source,
            rule_set(spark, make_rule("r", r"a\d"), make_rule("s", r"b\d", parent="r")),
        )
    )
    assert plan.count("RLIKE(msg") == 2
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "struct<mobile_id:string,event_time:string,msg:string>" in plan


def test_preview_is_subset_of_test_job_output(spark, odd_dir):
    all_hits = Counter(
        (row[2], row[5])
        for row in run_equivalent_sql(labelling.label_test_job, odd_dir)[1].elements()
    )
    preview_hits = rows(labelling.hit_preview(spark, odd_dir, rows=20))
    assert preview_hits.total() == 20
    assert preview_hits <= all_hits
    assert rows(labelling.hit_preview(spark, odd_dir)) == all_hits
