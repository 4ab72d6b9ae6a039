"""Detect inconsistent labels on similar messages, revealing weak rules and corrupted text without manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, explode_outer

from rulesieve.functions.calendar import format_month, valid_day
from rulesieve.functions.labels import is_non_empty, parse_labels
from rulesieve.operators.labelling import with_rule_hit
from rulesieve.operators.rules import RuleSet
from rulesieve.operators.traffic import extract_template
from rulesieve.storage import materialize


def find_template_gaps(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the template and label pairs where only some of the template's messages receive the label.

    Messages with the same template differ only in signature and digits, so a gap means the rule misses a sender
    or a number length. Pre-aggregation limits each template's window partition to one row per label set,
    regardless of message volume.
    """
    labelled = with_rule_hit(messages.dropna(subset="msg"), rules)
    label_set_counts = labelled.groupBy(
        extract_template("msg").alias("template"), "rule_hit"
    ).count()
    return (
        label_set_counts.withColumn(
            "messages", F.sum("count").over(Window.partitionBy("template"))
        )
        .withColumn("label", explode(parse_labels("rule_hit")))
        .groupBy("template", "label", "messages")
        .agg(F.sum("count").alias("labelled"))
        .filter("labelled < messages")
        .withColumn("labelled_share", col("labelled") / col("messages"))
    )


def find_sender_dropouts(
    messages: DataFrame,
    rules: RuleSet,
    baseline_months: int = 3,
    min_expected: float = 5.0,
    max_share: float = 0.25,
) -> DataFrame:
    """Return the months where an active sender's hits for a label drop sharply, e.g. after a message is reworded.

    ``expected_hits`` is based on the label's hit rate in the sender's previous ``baseline_months`` active months.
    A month is flagged if at least ``min_expected`` hits are expected and at most ``max_share`` of them occur.
    Rows without an ``app_name`` or a valid date are excluded. Every join input has at most one row per sender,
    month and label.
    """
    sender_messages = messages.filter(is_non_empty("app_name")).withColumn(
        "year_month", format_month(valid_day("the_date"))
    )
    labelled = with_rule_hit(sender_messages.dropna(subset="year_month"), rules)
    label_set_counts = materialize(
        labelled.groupBy("app_name", "year_month", "rule_hit").count()
    )
    message_counts = label_set_counts.groupBy("app_name", "year_month").agg(
        F.sum("count").alias("messages")
    )
    keys = ["app_name", "label", "year_month"]
    by_label = label_set_counts.withColumn("label", explode(parse_labels("rule_hit")))
    hit_counts = by_label.groupBy(keys).agg(F.sum("count").alias("hits"))
    monthly_counts = (
        message_counts.join(
            hit_counts.select("app_name", "label").distinct(), "app_name"
        )
        .join(hit_counts, keys, "left")
        .fillna(0)
    )
    baseline_window = (
        Window.partitionBy("app_name", "label")
        .orderBy("year_month")
        .rowsBetween(-baseline_months, -1)
    )
    expected_hits = (
        col("messages")
        * F.sum("hits").over(baseline_window).cast("double")
        / F.sum("messages").over(baseline_window)
    )
    stats = monthly_counts.withColumn("expected_hits", expected_hits)
    return stats.filter(
        (stats.expected_hits >= min_expected)
        & (stats.hits <= max_share * stats.expected_hits)
    )


def count_redelivery_losses(messages: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the messages that have each label in any copy, and those missing it in their first or latest batch.

    Any copy of a redelivered message may be truncated, so this measures the labels lost by deduplicating to one.
    Messages are identified by ``row_key``, and their copies are aggregated to one row per label before comparison.
    """
    labelled = with_rule_hit(messages, rules).withColumn(
        "label", explode_outer(parse_labels("rule_hit"))
    )
    batch_ranges = labelled.groupBy("row_key", "label").agg(
        F.min("file_no").alias("since"), F.max("file_no").alias("until")
    )
    message_window = Window.partitionBy("row_key")
    with_message_range = batch_ranges.withColumns(
        {
            "first": F.min("since").over(message_window),
            "latest": F.max("until").over(message_window),
        }
    )
    return (
        with_message_range.dropna(subset="label")
        .groupBy("label")
        .agg(
            count("*").alias("messages"),
            count_if(col("first") < col("latest")).alias("redelivered"),
            count_if(col("first") < col("since")).alias("missing_in_first"),
            count_if(col("until") < col("latest")).alias("missing_in_latest"),
        )
    )
