"""Data quality checks on customer cohort lists and on the extracts built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_get,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    day,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from rulesieve.functions.calendar import month_start, format_month, valid_day
from rulesieve.functions.labels import format_labels, null_if_empty, parse_labels
from rulesieve.operators.cohorts import (
    LOOK_BACK_DAYS,
    Cohort,
    match_deliveries_to_cohorts,
    extract_all_cohorts,
    spanned_months,
)
from rulesieve.operators.distribution import lookup_join
from rulesieve.operators.reconciliation import compare_multisets


def summarize_cohorts(cohort_list: DataFrame, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Return invalid row counts, phone counts and the required history date range for each cohort."""
    has_phone = col("phone").isNotNull()
    phone_stats = (
        cohort_list.select(
            "pt",
            null_if_empty("mobile_id").alias("phone"),
            valid_day("back_date").alias("day"),
        )
        .withColumn("day", when(has_phone, col("day")))
        .groupBy("pt", "phone")
        .agg(
            count("*").alias("rows"),
            count("day").alias("usable"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )
    return phone_stats.groupBy("pt").agg(
        F.sum("rows").alias("listed_rows"),
        F.sum(when(has_phone, 0).otherwise(col("rows"))).alias("no_id_rows"),
        F.sum(when(has_phone, col("rows") - col("usable")).otherwise(0)).alias(
            "bad_date_rows"
        ),
        count("earliest").alias("phones"),
        count_if(col("earliest") < col("latest")).alias("multi_date_phones"),
        date_sub(F.min("earliest"), days).alias("start_date"),
        F.max("latest").alias("end_date"),
    )


def build_month_plan(cohort: Cohort) -> DataFrame:
    """Count the phones to extract per cohort and spanned month, and flag the months that monthly stepping reaches."""
    phone_counts = (
        cohort.look_back_months()
        .groupBy("pt", "month")
        .agg(count_distinct("mobile_id").alias("phones"))
    )
    plan = spanned_months(cohort, "pt").join(phone_counts, ["pt", "month"], "left")
    return plan.fillna({"phones": 0}).select("pt", "year_month", "phones", "stepped")


def measure_leakage(hits: DataFrame, cohort: Cohort) -> DataFrame:
    """Compare each cohort's whole-month extract with the rows in its exact look-back windows.

    A phone's look-back dates are aggregated into one row per month with a bitmask of the in-window days,
    so each hit joins to a cohort at most once.
    """
    back_date_offset = datediff("back_date", month_start(col("month")))
    month_masks = (
        cohort.touched_months()
        .withColumns(
            {
                "low": greatest(back_date_offset - cohort.days + 1, lit(0)),
                "high": least(back_date_offset, lit(30)),
            }
        )
        .groupBy("pt", "mobile_id", "month")
        .agg(
            bool_or(col("month") >= cohort.first_whole_month).alias("delivered"),
            bit_or(expr("shiftleft(2L, high) - shiftleft(1L, low)")).alias("due_days"),
        )
    )
    is_delivered = col("delivered")
    in_window = bit_get("due_days", day("day") - 1) == 1
    counts = (
        cohort.join_months(
            cohort.history(hits).select("mobile_id", "month", "day"), month_masks
        )
        .groupBy("pt")
        .agg(
            count_if(is_delivered).alias("delivered_rows"),
            count_if(in_window).alias("due_rows"),
            count_if(is_delivered & ~in_window).alias("leaked_rows"),
            count_if(in_window & ~is_delivered).alias("omitted_rows"),
        )
    )
    return cohort.members.select("pt").distinct().join(counts, "pt", "left").fillna(0)


def measure_coverage(hits: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the share of each cohort's phones with history, per label. The empty label holds the overall rate."""
    match_counts = (
        extract_all_cohorts(hits, cohort)
        .withColumn("label", explode(array_append(parse_labels("rule_hit"), "")))
        .groupBy(col("file_no").alias("pt"), "label")
        .agg(
            count("*").alias("hit_rows"),
            count_distinct("mobile_id").alias("matched_phones"),
        )
    )
    cohort_sizes = cohort.members.groupBy("pt").agg(
        count_distinct("mobile_id").alias("cohort_phones")
    )
    return (
        cohort_sizes.join(match_counts, "pt", "left")
        .fillna({"label": "", "hit_rows": 0, "matched_phones": 0})
        .select("pt", "label", "hit_rows", "matched_phones", "cohort_phones")
        .withColumn("match_rate", col("matched_phones") / col("cohort_phones"))
    )


def reconcile_deliveries(
    deliveries: DataFrame, master: DataFrame, cohort_list: DataFrame
) -> DataFrame:
    """Reconcile stored deliveries with a fresh extract, counting missing and surplus rows per delivery and month."""
    delivery_members = lookup_join(
        cohort_list, match_deliveries_to_cohorts(deliveries, cohort_list), ["pt"]
    )
    expected = extract_all_cohorts(
        master, Cohort.of(delivery_members.withColumn("pt", col("file_no")))
    )

    def normalize_rows(df: DataFrame) -> DataFrame:
        normalized_cols = {
            "rule_hit": format_labels(parse_labels("rule_hit")),
            "year_month": format_month(valid_day("the_date")),
        }
        return df.filter(valid_day("the_date").isNotNull()).withColumns(normalized_cols)

    return compare_multisets(
        normalize_rows(deliveries), normalize_rows(expected), ["file_no", "year_month"]
    ).select(
        "file_no",
        "year_month",
        col("old_rows").alias("stored_rows"),
        col("new_rows").alias("expected_rows"),
        (col("new_rows") - col("matched_rows")).alias("missing_rows"),
        (col("old_rows") - col("matched_rows")).alias("surplus_rows"),
    )
