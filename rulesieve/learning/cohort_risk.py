"""Predict from a cohort member's look-back window whether a label will occur shortly after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    when,
)

from rulesieve.learning.features import with_token_features
from rulesieve.learning.scoring import fit_predict_probability
from rulesieve.operators.cohort_features import CASE, label_recency, find_positive_cases
from rulesieve.operators.cohorts import Cohort
from rulesieve.storage import materialize

# Each case gets one feature token per label, window and hit-count threshold reached.
_HIT_COUNT_THRESHOLDS = (1, 2, 4, 8)
_REG_PARAM = 0.02


def predict_risk(
    hits: DataFrame,
    cohort: Cohort,
    label: str,
    horizon_days: int,
    train_filter: Column,
    score_filter: Column,
) -> DataFrame:
    """Train on cases matching ``train_filter`` and predict a ``risk_score`` for those matching ``score_filter``.

    A case is a (phone, ``back_date``) pair. Its ``outcome`` is whether the phone receives ``label`` within
    ``horizon_days`` after that date. Its features use no data later than that date.
    """
    selected_cohort = Cohort(
        cohort.members.filter(train_filter | score_filter), cohort.days
    )
    cases_df = materialize(
        selected_cohort.members.select(*CASE)
        .distinct()
        .join(_build_history_tokens(hits, selected_cohort), CASE, "left")
        .join(
            find_positive_cases(hits, selected_cohort, label, horizon_days),
            CASE,
            "left",
        )
        .withColumns(
            {
                "tokens": coalesce("tokens", array()),
                "outcome": col("outcome").isNotNull(),
            }
        )
    )
    features_df = with_token_features(cases_df)
    scored_df = fit_predict_probability(
        features_df.filter(train_filter),
        features_df.filter(score_filter),
        "risk_score",
        _REG_PARAM,
    )
    return scored_df.select(*CASE, "outcome", "risk_score")


def _build_history_tokens(hits: DataFrame, cohort: Cohort) -> DataFrame:
    recency_df = label_recency(hits, cohort)
    threshold_tokens = [
        when(
            col(window_col) >= threshold,
            concat("label", lit(f" {window_col} {threshold}")),
        )
        for window_col in recency_df.columns
        if window_col.startswith("hits_")
        for threshold in _HIT_COUNT_THRESHOLDS
    ]
    return recency_df.groupBy(*CASE).agg(
        flatten(collect_list(array_compact(array(*threshold_tokens)))).alias("tokens")
    )
