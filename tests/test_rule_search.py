"""Rule search needs few passes and finds the same rules regardless of how the work is partitioned."""

import random

from pyspark.sql.functions import lit

from rulesieve.functions.literals import create_literal_df
from rulesieve.operators.labelling import with_rule_hit
from tests.helpers import rows, make_rule, rule_set


def make_reviewed_df(spark, examples):
    records = (
        (str(key), text, [], verdict) for key, (text, verdict) in enumerate(examples)
    )
    return create_literal_df(
        spark,
        records,
        "row_key string, msg string, given array<string>, verdict array<string>",
    )


def test_only_shortlisted_rules_are_evaluated(spark):
    rules = rule_set(
        spark,
        make_rule("a", "x"),
        make_rule("b", "x"),
        make_rule("c", "y"),
        make_rule("d", "x", parent="a"),
    )
    messages_df = spark.range(1).select(
        lit("x").alias("msg"), lit([0, 2, 3]).alias("shortlist")
    )
    assert rows(with_rule_hit(messages_df, rules, "shortlist"), "rule_hit") == {
        ("a,d",): 1
    }
