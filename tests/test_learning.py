"""Model evaluation on held-out data, and handling of empty or degenerate training sets."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from rulesieve.functions.literals import create_literal_df
from rulesieve.learning import cohort_risk, hit_scores, segments
from rulesieve.learning.text_classifier import TextClassifier
from rulesieve.operators.cohorts import Cohort
from rulesieve.queries import models
from tests import brute_force
from tests.helpers import (
    make_df,
    make_hit,
    message,
    read_records,
    rows,
    make_rule,
    rule_set,
)

REVIEWED_SCHEMA = (
    "row_key string, msg string, given array<string>, verdict array<string>"
)


def area_under_roc(predictions):
    predictions_pdf = pd.DataFrame(predictions, columns=["score", "outcome"])
    num_positives = predictions_pdf.outcome.sum()
    return (
        predictions_pdf.score.rank()[predictions_pdf.outcome].mean()
        - (num_positives + 1) / 2
    ) / (len(predictions_pdf) - num_positives)


def count_texts_first_seen_since_cutoff(data_dir):
    days_by_message = defaultdict(list)
    for row in read_records(data_dir, "sms_messages"):
        if row["msg"] is not None and (day := brute_force.day(row["the_date"])):
            days_by_message[row["row_key"], row["msg"]].append(day)
    return Counter(
        key for key, days in days_by_message.items() if min(days) >= date(2021, 12, 1)
    )


@pytest.mark.parametrize(
    ("checks", "expected"),
    [
        (
            {"取件": ["b", "a"], "你好": [], "还款": ["c"]},
            {"取件": "a,b", "你好": "", "还款": "c", "": ""},
        ),
        ({"取件": ["a"]}, {"取件": "a"}),
        ({}, {"取件": ""}),
    ],
)
def test_saved_classifier_predicts_without_retraining(
    spark, workspace, checks, expected
):
    train_df = create_literal_df(
        spark, list(checks.items()) * 3, "msg string, verdict array<string>"
    )
    TextClassifier.fit(train_df).save(spark, workspace.path("model"))
    texts_df = create_literal_df(spark, zip(expected), "msg string")
    assert (
        dict(
            TextClassifier.load(spark, workspace.path("model"))
            .predict(texts_df)
            .collect()
        )
        == expected
    )


def test_detects_missed_hits_without_manual_reviews(spark, workspace, medium_dir):
    rules = brute_force.get_active_rules(read_records(medium_dir, "label_rules"))
    texts = brute_force.get_distinct_texts(read_records(medium_dir, "sms_messages"))
    suggestions = models.learn_missed_hits(spark, medium_dir, workspace).collect()
    unlabelled = Counter(
        (key, text)
        for key, text in texts
        if not brute_force.get_fired_rules(rules, text)
    )
    assert Counter(row[:2] for row in suggestions) == unlabelled
    reviewed_labels = brute_force.get_reviewed_labels(
        read_records(medium_dir, "message_reviews")
    )
    eval_rows = [
        (label, score, reviewed_labels[key])
        for key, _, label, score in suggestions
        if key in reviewed_labels
    ]
    accuracy = np.mean(
        [label in true_labels for label, _, true_labels in eval_rows if true_labels]
    )
    roc_auc = area_under_roc(
        [(score, bool(true_labels)) for _, score, true_labels in eval_rows]
    )
    assert min(accuracy, roc_auc) >= 0.7
    stored_metrics = dict(spark.table(workspace.table("measures")).collect())
    assert stored_metrics == pytest.approx(
        {"right_share": accuracy, "area_under_roc": roc_auc}, abs=0.005
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [(["", "b", None], {None}), (["a", "", "\n", "b" * 9_000], {"a"}), (["a"], set())],
)
def test_label_suggestions_require_at_least_one_hit(spark, texts, expected):
    messages_df = make_df(spark, "sms_messages", map(message, texts))
    suggestions = hit_scores.suggest_missed_hits(
        messages_df, rule_set(spark, make_rule("a", "a"))
    ).collect()
    assert {row.suggested_label for row in suggestions} == expected
    assert all(0 <= row.score <= 1 for row in suggestions)


def test_lookback_features_predict_arrears(spark, large_dir):
    assert (
        area_under_roc(
            models.learn_cohort_risk(spark, large_dir)
            .select("risk_score", "outcome")
            .collect()
        )
        >= 0.8
    )


def test_outcome_window_starts_after_lookback_date_and_needs_no_training_data(spark):
    day_by_phone = {
        "same day": "2021-11-01",
        "next day": "2021-11-2",
        "day 60": "2021-12-31",
        "day 61": "2022-01-01",
    }
    hit_records = [
        make_hit(phone, day, rule_hit="x,arrears")
        for phone, day in day_by_phone.items()
    ]
    hits_df = make_df(
        spark,
        "master_hits",
        [*hit_records, make_hit("other label", "2021-11-02", rule_hit="long_arrears")],
    )
    phones = [*day_by_phone, "other label", "no history"]
    members_df = make_df(
        spark,
        "cohort_members",
        ({"mobile_id": phone, "back_date": "2021-11-01"} for phone in phones * 2),
    )
    predictions_df = cohort_risk.predict_risk(
        hits_df, Cohort.of(members_df), "arrears", 60, lit(False), lit(True)
    )
    assert rows(predictions_df.drop("back_date")) == Counter(
        (phone, phone in ("next day", "day 60"), 0.5) for phone in phones
    )


def test_segments_are_compact_and_most_phones_are_nearest_own_centroid(
    spark, medium_dir
):
    label_counts = defaultdict(Counter)
    for row in read_records(medium_dir, "master_hits"):
        for label in (
            brute_force.parse_labels(row["rule_hit"]) if row["mobile_id"] else ()
        ):
            label_counts[row["mobile_id"]][label] += 1
    counts_pdf = pd.DataFrame(label_counts).T.fillna(0).sort_index()
    segments_pdf = (
        models.learn_mobile_segments(spark, medium_dir)
        .toPandas()
        .set_index("mobile_id")
        .sort_index()
    )
    assert segments_pdf.label_hits.to_dict() == counts_pdf.sum(axis=1).to_dict()

    label_shares = counts_pdf.div(segments_pdf.label_hits, axis=0)
    centroids = label_shares.groupby(segments_pdf.segment).mean()
    squared_distances = pd.DataFrame(
        {
            segment: ((label_shares - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert (squared_distances.idxmin(axis=1) == segments_pdf.segment).mean() >= 0.9
    within_cluster_sse = sum(
        squared_distances.at[phone, segment]
        for phone, segment in segments_pdf.segment.items()
    )
    assert (
        within_cluster_sse
        <= 0.75 * ((label_shares - label_shares.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(("labels", "groups"), [([","], 0), (["a", "a,a", "b"], 2)])
def test_segmentation_handles_fewer_label_distributions_than_segments(
    spark, labels, groups
):
    hits_df = make_df(
        spark,
        "master_hits",
        (
            make_hit(str(phone), rule_hit=rule_hit)
            for phone, rule_hit in enumerate(labels)
        ),
    )
    assert (
        len(rows(segments.segment_phones(hits_df, 6, seed=0, starts=1), "segment"))
        == groups
    )


def test_segmentation_handles_thousands_of_labels(spark):
    hit_records = (
        make_hit(str(phone), rule_hit=f"common{phone % 2},rare{phone}")
        for phone in range(2_500)
    )
    segments_df = segments.segment_phones(
        make_df(spark, "master_hits", hit_records), 2, seed=0
    )
    assert list(rows(segments_df, "segment").values()) == [1_250] * 2
