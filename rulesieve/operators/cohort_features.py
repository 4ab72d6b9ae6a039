"""Model features for cohort members, computed as of each member's look-back date.

Hits are pre-aggregated per phone and day or month before the join to members. This bounds a phone's
row count by the number of dates and labels, regardless of its hit volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    least,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from rulesieve.functions.calendar import valid_day
from rulesieve.functions.labels import get_label_code, parse_labels
from rulesieve.operators.cohorts import Cohort
from rulesieve.storage import materialize

RECENT_WINDOWS = (7, 30, 90)
# Join key for a case: a phone and look-back date, independent of cohort.
CASE = ["mobile_id", "back_date"]


def label_recency(
    hits: DataFrame, cohort: Cohort, windows: Sequence[int] = RECENT_WINDOWS
) -> DataFrame:
    """Compute windowed hit counts and days since the last hit per phone, look-back date and observed label."""
    daily_counts = (
        cohort.narrowed(cohort.history(hits))
        .withColumn("label", explode(parse_labels("rule_hit")))
        .groupBy("mobile_id", "month", "day", "label")
        .agg(count("*").alias("hits"))
    )
    age_days = datediff("back_date", "day")
    window_counts = [
        F.sum(when(age_days < days, col("hits")).otherwise(0)).alias(f"hits_{days}")
        for days in (*(days for days in windows if days < cohort.days), cohort.days)
    ]
    return (
        _join_cases(daily_counts, cohort.touched_months())
        .filter(age_days.between(0, cohort.days - 1))
        .groupBy(*CASE, "label")
        .agg(
            *window_counts,
            count("*").alias("active_days"),
            F.min(age_days).alias("days_since_last"),
        )
    )


def window_features(
    hits: DataFrame, cohort: Cohort, windows: Sequence[int] = RECENT_WINDOWS
) -> DataFrame:
    """Return :func:`label_recency` for every member. Members without history get an empty label and zero counts."""
    recency = label_recency(hits, cohort, windows)
    count_cols = [
        column for column in recency.columns if column.startswith("hits_")
    ] + ["active_days"]
    features = cohort.members.distinct().join(recency, CASE, "left")
    return features.fillna({"label": ""} | dict.fromkeys(count_cols, 0)).select(
        "pt", *recency.columns
    )


def find_positive_cases(
    hits: DataFrame, cohort: Cohort, label: str, horizon_days: int
) -> DataFrame:
    """Return the cases that receive ``label`` within the horizon, using a look-back from the horizon's end."""
    horizon_cohort = Cohort(
        cohort.members.withColumn("back_date", date_add("back_date", horizon_days)),
        horizon_days,
    )
    positives = label_recency(
        hits.filter(col("rule_hit").contains(label)), horizon_cohort
    ).filter(col("label") == label)
    back_date = date_sub("back_date", horizon_days).alias("back_date")
    return positives.select("mobile_id", back_date, lit(True).alias("outcome"))


def information_value(
    hits: DataFrame, cohort: Cohort, outcome: str, horizon_days: int, max_bin: int = 3
) -> DataFrame:
    """Compute weight of evidence (WoE) per look-back hit count bin, and information value per cohort and label.

    A case is bad if it receives the ``outcome`` label within ``horizon_days``. Cases whose horizon extends past
    the last hit date are excluded. Bin counts use additive smoothing of 0.5. Each label's zero-hit bin is the
    cohort total minus its other bins, which avoids a cross join of members and labels.
    """
    last_day = (
        hits.select("the_date")
        .distinct()
        .agg(F.max(valid_day("the_date")).cast("string"))
        .first()[0]
    )
    is_observed = datediff(lit(last_day).cast("date"), "back_date") >= horizon_days
    observed_cohort = Cohort(
        materialize(cohort.members.filter(is_observed).distinct()), cohort.days
    )
    # Never broadcast case tables: they grow with the cohorts and are far larger in memory than on disk.
    outcomes = find_positive_cases(hits, observed_cohort, outcome, horizon_days)
    cases = materialize(
        observed_cohort.members.join(outcomes.hint("merge"), CASE, "left")
    )
    class_conditions = {
        "bad_cases": col("outcome").isNotNull(),
        "good_cases": col("outcome").isNull(),
    }

    hit_bin = least(f"hits_{cohort.days}", lit(max_bin)).cast("int").alias("hit_bin")
    binned = (
        cases.hint("merge")
        .join(label_recency(hits, observed_cohort, windows=()), CASE)
        .groupBy("pt", "label", hit_bin)
    )
    nonzero_bins = materialize(
        binned.agg(
            *(
                count_if(condition).alias(name)
                for name, condition in class_conditions.items()
            )
        )
    )
    cohort_totals = cases.groupBy("pt").agg(
        *(
            count_if(condition).alias(f"all_{name}")
            for name, condition in class_conditions.items()
        )
    )
    zero_bin_counts = (
        (first(f"all_{name}") - F.sum(name)).alias(name) for name in class_conditions
    )
    zero_bins = (
        nonzero_bins.join(cohort_totals, "pt")
        .groupBy("pt", "label")
        .agg(lit(0).alias("hit_bin"), *zero_bin_counts)
    )

    bins = nonzero_bins.unionByName(zero_bins).filter("bad_cases + good_cases > 0")
    label_window = Window.partitionBy("pt", "label")
    bad_share, good_share = (
        (col(name) + 0.5) / F.sum(col(name) + 0.5).over(label_window)
        for name in class_conditions
    )
    woe_bins = bins.withColumns(
        {
            "weight_of_evidence": log(bad_share / good_share),
            "gap": bad_share - good_share,
        }
    )
    total_iv = F.sum(col("weight_of_evidence") * col("gap")).over(label_window)
    return woe_bins.withColumn("information_value", total_iv).drop("gap")


def time_slot_vectors(
    hits: DataFrame, cohort: Cohort, codes: Mapping[str, str]
) -> DataFrame:
    """Build a sparse count vector of features such as ``x7_t2_0`` over each member's look-back months."""
    monthly_counts = (
        cohort.narrowed(cohort.history(hits))
        .withColumn("label", explode(parse_labels("rule_hit")))
        .withColumn(
            "name",
            concat(
                get_label_code(col("label"), codes),
                lit("_"),
                "time_slot",
                lit("_"),
                "date_slot",
            ),
        )
        .filter(col("name").isNotNull())
        .groupBy("mobile_id", "month", "name")
        .agg(count("*").alias("hits"))
    )
    vectors = (
        _join_cases(monthly_counts, cohort.look_back_months())
        .groupBy(*CASE, "name")
        .agg(F.sum("hits").alias("hits"))
        .groupBy(*CASE)
        .agg(sort_array(collect_list(struct("name", "hits"))).alias("features"))
    )
    return (
        cohort.members.distinct()
        .join(vectors, CASE, "left")
        .select(
            "pt",
            *CASE,
            coalesce("features.name", array()).alias("feature_names"),
            coalesce("features.hits", array()).alias("feature_counts"),
        )
    )


def _join_cases(counts: DataFrame, case_months: DataFrame) -> DataFrame:
    """Join counts on phone and month to the cases whose look-back includes that month.

    Forces a sort-merge join: Spark estimates the exploded months at the size of the compressed cohort list
    and would otherwise broadcast them.
    """
    return counts.join(
        case_months.select(*CASE, "month").distinct().hint("merge"),
        ["mobile_id", "month"],
    )
