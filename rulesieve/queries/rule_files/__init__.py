"""Queries for parsing and validating rule files before deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulesieve.operators import rule_checks
from rulesieve.plans import trials
from rulesieve.queries import inputs
from rulesieve.sinks.catalog import replace_table
from rulesieve.sources.tables import read_table
from rulesieve.storage import Workspace


def rule_file_load(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Parse the draft rule file into typed rows, writing lines with the wrong field count to a quarantine table."""
    workspace = workspace or Workspace(spark, "rule_file")
    draft = inputs.load_draft_rule_file(workspace, data_dir)
    replace_table(draft.misshapen, workspace.table("misshapen_lines"))
    return draft.rules


def rule_file_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every error in the draft that would fail a job or silently disable a rule."""
    return rule_checks.lint_rule_file(
        inputs.load_draft_rule_file(Workspace(spark, "rule_file"), data_dir)
    )


def pattern_portability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag draft regex patterns that behave differently in SQL, and suggest an equivalent rewrite for each."""
    return rule_checks.check_pattern_portability(
        inputs.load_draft_rule_file(Workspace(spark, "rule_file"), data_dir).rules
    )


def rule_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each draft rule's ancestors up to a level-1 rule, reporting broken chains and cycles."""
    return rule_checks.resolve_ancestry(
        inputs.load_draft_rule_file(Workspace(spark, "rule_file"), data_dir).rules
    )


def rule_evaluation_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deployed rules in evaluation order, with the rules that can enable each level-2 rule."""
    return rule_checks.compute_evaluation_order(
        read_table(spark, data_dir, "label_rules")
    )


def draft_rules_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the draft's invalid rules and label the whole source with the valid ones."""
    workspace = Workspace(spark, "draft_trial")
    draft = inputs.load_draft_rule_file(workspace, data_dir)
    messages = inputs.read_messages(spark, data_dir)
    return trials.try_draft(
        messages, draft, workspace.table("test_hits"), workspace.table("dropped_rules")
    )
