"""Message traffic profiling and rule coverage analysis."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    posexplode_outer,
    regexp_replace,
    row_number,
    size,
    spark_partition_id,
    struct,
    when,
)

from rulesieve.functions.labels import null_if_empty, is_non_empty, parse_labels
from rulesieve.operators.components import connected_components
from rulesieve.operators.distribution import lookup_join
from rulesieve.operators.labelling import with_fired_rules, with_rule_hit
from rulesieve.operators.rules import RuleSet
from rulesieve.storage import materialize

# A frequent-items sketch with m counters has a count error of at most 3.5 / m of all rows.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_GROUPS = 512


def extract_template(column: str) -> Column:
    """Strip 【signatures】 from the text and replace each digit sequence with ``#``."""
    return regexp_replace(regexp_replace(column, "【[^】]*+】", ""), r"\p{Nd}+", "#")


def find_unlabelled_templates(
    messages: DataFrame, rules: RuleSet, top_n: int
) -> DataFrame:
    """Return the ``top_n`` most common templates among messages that match no rule."""
    unmatched = with_fired_rules(messages.filter(col("msg").isNotNull()), rules).filter(
        size("fired") == 0
    )
    templates = unmatched.groupBy(extract_template("msg").alias("template")).agg(
        count("*").alias("messages"),
        count_distinct(null_if_empty("mobile_id")).alias("phones"),
    )
    order = [desc("messages"), asc("template")]
    return (
        templates.orderBy(*order)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def compute_sender_coverage(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Compute each sender's share of labelled messages and its most frequent label."""
    sender = coalesce(
        null_if_empty("app_name"), null_if_empty("suspected_app_name"), lit("")
    ).alias("sender")
    hit_counts = (
        with_rule_hit(messages, rules)
        .groupBy(sender, "rule_hit")
        .agg(count("*").alias("rows"))
    )
    # Count each message under its first label only, to avoid a second pass for the sender's total.
    message_count = when(coalesce("place", lit(0)) == 0, col("rows")).otherwise(0)
    label_counts = (
        hit_counts.select(
            "sender",
            "rows",
            posexplode_outer(parse_labels("rule_hit")).alias("place", "label"),
        )
        .groupBy("sender", "label")
        .agg(F.sum("rows").alias("rows"), F.sum(message_count).alias("messages"))
    )
    has_label = col("label").isNotNull()
    totals = label_counts.groupBy("sender").agg(
        F.sum("messages").alias("messages"),
        F.sum(when(has_label, col("messages")).otherwise(0)).alias("labelled"),
        F.min(when(has_label, struct((-col("rows")).alias("fewest"), "label"))).alias(
            "main"
        ),
    )
    return totals.select(
        "sender",
        "messages",
        "labelled",
        (col("labelled") / col("messages")).alias("labelled_share"),
        col("main.label").alias("main_label"),
        coalesce(-col("main.fewest"), lit(0)).alias("main_label_rows"),
    )


def cluster_senders(messages: DataFrame) -> DataFrame:
    """Cluster sender names that are connected through shared sending numbers.

    Names that share a number are linked to the lexicographically smallest one: one edge per name, not per pair.
    """
    valid_messages = messages.filter(
        is_non_empty("app_name") & is_non_empty("main_call_no")
    )
    sender_numbers = materialize(
        valid_messages.select("app_name", "main_call_no").distinct()
    )
    hubs = sender_numbers.groupBy("main_call_no").agg(F.min("app_name").alias("hub"))
    edges = materialize(
        lookup_join(sender_numbers, hubs, ["main_call_no"])
        .groupBy("app_name", "hub")
        .agg(count("*").alias("numbers"))
    )
    hub_number_count = F.sum(
        when(col("app_name") == col("hub"), col("numbers")).otherwise(0)
    )
    components = connected_components(
        edges.select("app_name", "hub")
    ).withColumnRenamed("node", "app_name")
    senders = (
        edges.groupBy("app_name")
        .agg(hub_number_count.alias("numbers"))
        .join(components, "app_name", "left")
        .withColumn("component", coalesce("component", "app_name"))
    )
    senders = materialize(senders)
    clusters = senders.groupBy("component").agg(
        F.min("app_name").alias("family_name"),
        count("*").alias("family_size"),
        F.sum("numbers").alias("family_numbers"),
    )
    return lookup_join(senders, clusters, ["component"]).select(
        "app_name", *clusters.columns[1:]
    )


def find_frequent_senders(
    messages: DataFrame, min_share: float = 0.01, max_error: float = 0.002
) -> DataFrame:
    """Find sending numbers that account for roughly ``min_share`` of the rows or more, using fixed-size sketches.

    Counts are off by at most ``max_error`` of all rows. Every number at or above ``min_share`` is returned,
    and none below ``min_share - 2 * max_error``. Each task builds one frequent-items sketch, and the
    sketches are merged in two stages so that no single task receives them all.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("the error must be positive and less than half the share")
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    max_candidates = min(num_counters, math.ceil(1 / (min_share - 2 * max_error)))
    merged_sketch = (
        messages.filter(is_non_empty("main_call_no"))
        .groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(main_call_no, {num_counters}) AS summary"),
            count("*").alias("rows"),
        )
        # Group by a constant so that empty input yields no rows; a global aggregate would fail.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(summary, {num_counters}) AS summary"),
            F.sum("rows").alias("total_rows"),
        )
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(summary, {max_candidates}))", "total_rows"
        )
        .filter(col("count") >= (min_share - max_error) * col("total_rows"))
        .select(
            col("item").alias("main_call_no"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
