"""Reports on stored hit rows for downstream users of the labels as model features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lag,
    least,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from rulesieve.functions.calendar import (
    month_number,
    month_start,
    format_month,
    valid_day,
)
from rulesieve.functions.labels import (
    format_labels,
    get_label_code,
    null_if_empty,
    is_non_empty,
    parse_labels,
)
from rulesieve.operators.distribution import rows_per_task, get_shuffle_partitions
from rulesieve.storage import materialize

# 2^14 registers: sketches of at most 16 KB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def encode(hits: DataFrame, codes: Mapping[str, str]) -> DataFrame:
    """Replace ``rule_hit`` with its short label ``codes`` and an ``unmapped`` column of labels that have no code."""
    labels = parse_labels("rule_hit")
    label_codes = array_distinct(
        array_compact(transform(labels, lambda label: get_label_code(label, codes)))
    )
    unmapped = F.filter(labels, lambda label: get_label_code(label, codes).isNull())
    return hits.select(
        *("mobile_id", "time_slot", "date_slot"),
        format_labels(label_codes).alias("codes"),
        format_labels(unmapped).alias("unmapped"),
        *("the_date", "file_no"),
    )


def explode_dated_labels(hits: DataFrame) -> DataFrame:
    """Explode hits into one row per ``label`` with a parsed ``day``, dropping rows with invalid dates."""
    valid_hits = hits.withColumn("day", valid_day("the_date")).dropna(subset="day")
    return valid_hits.withColumn("label", explode(parse_labels("rule_hit")))


def rollup_by_slot(hits: DataFrame) -> DataFrame:
    """Count hits and exact distinct phones per label for every grouping set of month, time slot and weekend flag.

    Rows are partitioned by label and phone before the 8x expansion into subtotals, so the expanded rows are
    never shuffled, unlike ``cube`` with a distinct count. Spark sizes tasks by their input, so the partition
    count is set explicitly from the expanded row count.
    """
    spark = hits.sparkSession
    dimensions = ["year_month", "time_slot", "date_slot"]
    (max_cells,) = hits.agg(
        zeroifnull(F.sum(array_size(parse_labels("rule_hit"))))
    ).first()
    num_partitions = max(
        get_shuffle_partitions(spark),
        max_cells * 2 ** len(dimensions) // rows_per_task(spark) + 1,
    )
    cells = (
        explode_dated_labels(hits)
        .groupBy(
            "label",
            null_if_empty("mobile_id").alias("phone"),
            format_month("day").alias("year_month"),
            coalesce("time_slot", lit("unknown")).alias("time_slot"),
            "date_slot",
        )
        .agg(count("*").alias("hits"))
        .repartition(num_partitions, "label", "phone")
    )
    for dimension in dimensions:
        cells = cells.withColumn(dimension, explode(array(dimension, lit("all"))))
    phone_totals = cells.groupBy("label", "phone", *dimensions).agg(
        F.sum("hits").alias("hits")
    )
    return phone_totals.groupBy("label", *dimensions).agg(
        F.sum("hits").alias("hits"), count("phone").alias("phones")
    )


def detect_volume_anomalies(
    hits: DataFrame, baseline_days: int = 28, factor: int = 3, min_hits: int = 5
) -> DataFrame:
    """Return the days when a label's hit count is above ``factor`` times, or below ``1 / factor`` of, its trailing mean."""
    day_number = unix_date(valid_day("the_date"))
    first_day, last_day = (
        hits.select("the_date")
        .distinct()
        .agg(F.min(day_number), F.max(day_number))
        .first()
    )
    daily_counts = _count_daily_hits(hits).select(
        "label", unix_date("day").alias("day"), "hits"
    )
    all_days = explode(
        sequence(lit(first_day).cast("int"), lit(last_day).cast("int"))
    ).alias("day")
    date_spine = daily_counts.select("label").distinct().select("label", all_days)
    baseline_window = (
        Window.partitionBy("label").orderBy("day").rowsBetween(-baseline_days, -1)
    )
    with_baseline = (
        date_spine.join(daily_counts, ["label", "day"], "left")
        .fillna({"hits": 0})
        .select(
            "*",
            F.sum("hits").over(baseline_window).alias("total"),
            count("*").over(baseline_window).alias("days"),
        )
        .filter(col("days") == baseline_days)
    )
    # Multiply the daily count instead of dividing the total to keep the comparison in exact integer arithmetic.
    scaled_hits = col("hits") * baseline_days
    baseline_total = col("total")
    min_total = min_hits * baseline_days
    alert = when(
        (scaled_hits >= min_total) & (scaled_hits > factor * baseline_total), "surge"
    ).when(
        (baseline_total >= min_total) & (baseline_total > factor * scaled_hits), "drop"
    )
    return with_baseline.select(
        "label",
        date_from_unix_date("day").alias("alert_date"),
        "hits",
        (baseline_total / baseline_days).alias("baseline"),
        alert.alias("alert"),
    ).dropna(subset="alert")


def compute_label_drift(hits: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) and each label's contribution to it."""
    month = month_number("day")
    hit_count = col("hits")
    zero = lit(0).cast("long")
    comparison_rows = array(
        struct(
            month.alias("month"), hit_count.alias("hits"), zero.alias("previous_hits")
        ),
        struct(
            (month + 1).alias("month"),
            zero.alias("hits"),
            hit_count.alias("previous_hits"),
        ),
    )
    count_cols = ("hits", "previous_hits")
    monthly_counts = (
        _count_daily_hits(hits)
        .select("label", inline(comparison_rows))
        .groupBy("month", "label")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
    )
    month_window = Window.partitionBy("month")
    share, previous_share = (
        (col(column) + 1) / F.sum(col(column) + 1).over(month_window)
        for column in count_cols
    )
    psi_contributions = monthly_counts.select(
        "*",
        ((share - previous_share) * log(share / previous_share)).alias("drift"),
        (least(*(F.sum(column).over(month_window) for column in count_cols)) > 0).alias(
            "comparable"
        ),
    )
    return psi_contributions.filter("comparable").select(
        format_month(month_start(col("month"))).alias("year_month"),
        *("label", *count_cols, "drift"),
        F.sum("drift").over(month_window).alias("month_drift"),
    )


def sessionize_hits(hits: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Group hits into sessions per phone and label, starting a new one after a gap longer than ``max_gap_days``.

    Hits are pre-aggregated by day, so each window partition has at most one row per day, even for high-volume phones.
    """
    daily_counts = (
        explode_dated_labels(hits.filter(is_non_empty("mobile_id")))
        .groupBy("mobile_id", "label", "day")
        .count()
    )
    phone_label_window = Window.partitionBy("mobile_id", "label").orderBy("day")
    is_same_session = (
        datediff("day", lag("day").over(phone_label_window)) <= max_gap_days
    ).eqNullSafe(True)
    return (
        daily_counts.withColumn("start", when(~is_same_session, col("day")))
        .withColumn("first_day", F.max("start").over(phone_label_window))
        .groupBy("mobile_id", "label", "first_day")
        .agg(
            F.max("day").alias("last_day"),
            count("*").alias("active_days"),
            F.sum("count").alias("hits"),
        )
    )


def compute_label_transitions(hits: DataFrame, within_days: int = 30) -> DataFrame:
    """Compute how often, on how many phones and how soon one label follows another on a later day.

    An occurrence is a distinct phone, day and label. Each target occurrence is matched only to source occurrences
    since the target label last occurred, at most ``within_days`` earlier. The range join is bucketed by day, so
    rows per join key are bounded by the bucket width and number of labels, regardless of a phone's hit volume.
    """
    day = col("day")
    day_bucket = floor(col("day") / within_days).alias("block")
    labelled = explode_dated_labels(hits.filter(is_non_empty("mobile_id")))
    occurrences = materialize(
        labelled.select("mobile_id", unix_date("day").alias("day"), "label").distinct()
    )
    range_start = greatest(
        lag(day).over(Window.partitionBy("mobile_id", "label").orderBy(day)),
        day - within_days,
    )
    targets = occurrences.select("mobile_id", "label", day, range_start).toDF(
        "mobile_id", "to_label", "until", "since"
    )
    range_buckets = sequence(
        floor(col("since") / within_days), floor((col("until") - 1) / within_days)
    )
    sources = occurrences.select(
        "mobile_id", day_bucket, day, col("label").alias("from_label")
    )
    transitions = (
        sources.join(
            targets.withColumn("block", explode(range_buckets)), ["mobile_id", "block"]
        )
        .filter((day >= col("since")) & (day < col("until")))
        .groupBy("from_label", "to_label")
        .agg(
            count("*").alias("followed"),
            count_distinct("mobile_id").alias("phones"),
            avg(col("until") - day).alias("mean_gap_days"),
        )
    )
    return transitions.join(
        sources.groupBy("from_label").agg(count("*").alias("occurrences")), "from_label"
    ).select(
        *(
            "from_label",
            "to_label",
            "occurrences",
            "followed",
            "phones",
            "mean_gap_days",
        ),
        (col("followed") / col("occurrences")).alias("follow_rate"),
    )


def aggregate_phone_totals(hits: DataFrame) -> DataFrame:
    """Return total hits, weekend hits, and the first and last hit date per phone and label."""
    return (
        explode_dated_labels(hits.filter(is_non_empty("mobile_id")))
        .groupBy("mobile_id", "label")
        .agg(
            count("*").alias("hits"),
            count_if(col("date_slot") == "1").alias("weekend_hits"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def build_reach_sketches(hits: DataFrame) -> DataFrame:
    """Return the exact hit count and a HyperLogLog sketch of phones (``summary``) per label and month."""
    return (
        explode_dated_labels(hits.filter(is_non_empty("mobile_id")))
        .groupBy("label", format_month("day").alias("year_month"))
        .agg(
            count("*").alias("hits"),
            hll_sketch_agg("mobile_id", _HLL_LG_CONFIG_K).alias("summary"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct phones per label using only :func:`build_reach_sketches` output."""
    cumulative_sketch = hll_union_agg("summary").over(
        Window.partitionBy("label").orderBy("year_month")
    )
    # An unmerged sketch's estimate depends on input order; union it with itself to make the estimate deterministic.
    sketch_cols = {"month_phones": "summary", "phones_to_date": "to_date"}
    return sketches.withColumn("to_date", cumulative_sketch).select(
        *("label", "year_month", "hits"),
        *(
            hll_sketch_estimate(hll_union(sketch, sketch)).alias(name)
            for name, sketch in sketch_cols.items()
        ),
    )


def estimate_hit_count_quantiles(
    hits: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of hits per phone for each label."""
    labelled = hits.filter(is_non_empty("mobile_id")).select(
        "mobile_id", explode(parse_labels("rule_hit")).alias("label")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    label_stats = (
        labelled.groupBy("label", "mobile_id")
        .count()
        .groupBy("label")
        .agg(
            count("*").alias("phones"),
            F.max("count").alias("max_hits"),
            percentile_approx("count", probabilities, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    exploded_percentiles = explode(
        map_from_arrays(lit(list(percentiles)), "values")
    ).alias("pct", "hits_at")
    return label_stats.select("*", exploded_percentiles).select(
        "label", "pct", "phones", "max_hits", "hits_at"
    )


def _count_daily_hits(hits: DataFrame) -> DataFrame:
    """Count hits per ``label`` and ``day``, pre-aggregating identical raw strings to reduce parsing."""
    raw_counts = hits.groupBy("the_date", "rule_hit").count()
    return (
        explode_dated_labels(raw_counts)
        .groupBy("label", "day")
        .agg(F.sum("count").alias("hits"))
    )
