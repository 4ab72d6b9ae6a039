"""Reports for rule authors on rule behaviour and coverage gaps in real messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulesieve.operators import (
    consistency,
    rule_cover,
    rule_diagnostics,
    sampling,
    traffic,
)
from rulesieve.operators.rules import RuleSet
from rulesieve.plans import trials
from rulesieve.queries import inputs
from rulesieve.sources.tables import read_table
from rulesieve.storage import Workspace


def rule_hits_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """List which rule fired on which message."""
    return rule_diagnostics.get_hits_by_rule(*_load_messages_and_rules(spark, data_dir))


def rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that pass each successive condition of each rule."""
    return rule_diagnostics.compute_rule_funnel(
        *_load_messages_and_rules(spark, data_dir)
    )


def rule_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that fail exactly one condition of a rule."""
    return rule_diagnostics.find_near_misses(*_load_messages_and_rules(spark, data_dir))


def rule_match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and text matched by the rule's first pattern for each hit."""
    return rule_diagnostics.extract_match_evidence(
        *_load_messages_and_rules(spark, data_dir)
    )


def rule_search_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text each rule's regular expressions scan, to identify slow rules."""
    return rule_diagnostics.measure_regex_load(
        *_load_messages_and_rules(spark, data_dir)
    )


def rule_dialect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how pattern matches differ between the regex dialects of SQL and the labelling job."""
    return rule_diagnostics.measure_dialect_drift(
        *_load_messages_and_rules(spark, data_dir)
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that fire on the same messages."""
    return rule_diagnostics.compute_rule_overlap(
        *_load_messages_and_rules(spark, data_dir)
    )


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of removing each rule, including on the level-2 labels that depend on it."""
    return rule_diagnostics.compute_rule_ablation(
        *_load_messages_and_rules(spark, data_dir)
    )


def exclusion_term_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exclusion terms actually filter out messages."""
    return rule_diagnostics.measure_exclusion_effect(
        *_load_messages_and_rules(spark, data_dir)
    )


def rule_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every message whose labels would change under ``next_rules``, with the labels added and removed."""
    next_rules = inputs.rules(spark, data_dir, "next_rules")
    return rule_diagnostics.find_label_changes(
        *_load_messages_and_rules(spark, data_dir), next_rules
    )


def rule_cover_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rules by the number of additional phones each one covers (greedy set cover)."""
    return rule_cover.greedy_set_cover(*_load_messages_and_rules(spark, data_dir))


def sampled_rule_rates(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Build the sample table for rule tests and use it to estimate each rule's hit rate."""
    rules = inputs.rules(spark, data_dir)
    table = Workspace(spark, "sample").table("sample")
    return trials.estimate_rule_rates(
        inputs.read_messages(spark, data_dir), rules, table, one_in, seed
    )


def review_sample(
    spark: SparkSession, data_dir: str, per_label: int = 50, seed: int = 0
) -> DataFrame:
    """Sample the same number of messages per label, so that rare labels are also reviewed."""
    return sampling.sample_per_label(
        *_load_messages_and_rules(spark, data_dir), per_label, seed
    )


def unlabelled_templates(
    spark: SparkSession, data_dir: str, top: int = 200
) -> DataFrame:
    """Find the most common message templates that no rule matches."""
    return traffic.find_unlabelled_templates(
        *_load_messages_and_rules(spark, data_dir), top
    )


def template_label_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message templates that are labelled inconsistently because a rule lacks a signature or number format."""
    return consistency.find_template_gaps(*_load_messages_and_rules(spark, data_dir))


def sender_label_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a sender's hit rate for a label drops to near zero, e.g. after a wording change."""
    return consistency.find_sender_dropouts(*_load_messages_and_rules(spark, data_dir))


def sender_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sender's label coverage and the labels assigned."""
    return traffic.compute_sender_coverage(*_load_messages_and_rules(spark, data_dir))


def sender_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sender names that share sending numbers, so that one rule can list a whole cluster."""
    return traffic.cluster_senders(inputs.read_messages(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent sending numbers (heavy hitters) using bounded memory."""
    return traffic.find_frequent_senders(inputs.read_messages(spark, data_dir))


def _load_messages_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RuleSet]:
    return inputs.read_messages_to_label(spark, data_dir), inputs.rules(spark, data_dir)
