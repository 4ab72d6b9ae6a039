"""Test that tables that scale with cohort size are never broadcast."""

import re

import pytest

from rulesieve.operators import cohort_features
from rulesieve.operators.cohorts import Cohort
from tests.helpers import make_df, make_hit, get_executed_plan, rows


@pytest.fixture
def hits(spark):
    return make_df(
        spark,
        "master_hits",
        [make_hit("p", "2021-08-30"), make_hit("p", "2021-10-31", rule_hit="arrears")],
    )


@pytest.fixture
def cohort(spark):
    members = (
        {"pt": "c", "mobile_id": mobile_id, "back_date": "2021-09-01"}
        for mobile_id in "pq"
    )
    return Cohort.of(make_df(spark, "cohort_members", members))


def test_lookback_months_are_not_broadcast(hits, cohort):
    window_features_df = cohort_features.window_features(hits, cohort)
    for features_df in (
        window_features_df,
        cohort_features.time_slot_vectors(hits, cohort, {"old": "x1"}),
    ):
        assert re.findall(
            r"(\w+)Join \[mobile_id#\d+, month#", get_executed_plan(features_df)
        ) == ["SortMerge"]
    assert rows(window_features_df, "mobile_id", "label", "hits_7") == {
        ("p", "old", 1): 1,
        ("q", "", 0): 1,
    }


def test_information_value_does_not_broadcast_cases(hits, cohort, monkeypatch):
    plans = []
    original_materialize = cohort_features.materialize

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(cohort_features, "materialize", record_plan_and_materialize)
    result = cohort_features.information_value(hits, cohort, "arrears", 60)
    assert set(re.findall(r"(\w+)Join \[mobile_id#", "".join(plans))) == {"SortMerge"}
    assert rows(result, "hit_bin", "bad_cases", "good_cases") == {
        (0, 0, 1): 1,
        (1, 1, 0): 1,
    }
