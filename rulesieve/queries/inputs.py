"""Shared helpers for loading and preparing query inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rulesieve.operators.cohorts import Cohort
from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.operators.rules import RuleSet
from rulesieve.operators.verdicts import checked_messages, with_given_labels
from rulesieve.sinks.partitioned import PartitionedTable, get_or_create_result_table
from rulesieve.sources.rule_files import RuleFile, read_rule_file, write_lines
from rulesieve.sources.tables import RESULT_COLUMNS, read_table
from rulesieve.storage import Workspace


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_messages")


def read_messages_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_messages(spark, data_dir))


def master_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "master_hits")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_reviews")


def rules(spark: SparkSession, data_dir: str, table: str = "label_rules") -> RuleSet:
    return RuleSet.from_table(read_table(spark, data_dir, table))


def load_reviewed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load manually reviewed messages with their ``verdict`` and the deployed rules' labels in ``given``."""
    reviewed_df = checked_messages(
        read_messages(spark, data_dir), read_reviews(spark, data_dir)
    )
    return with_given_labels(reviewed_df, rules(spark, data_dir))


def load_cohort(
    spark: SparkSession, data_dir: str, name_pattern: str | None = None
) -> Cohort:
    return Cohort.of(read_table(spark, data_dir, "cohort_members"), name_pattern)


def load_draft_rule_file(workspace: Workspace, data_dir: str) -> RuleFile:
    """Write the draft rules to a TSV file in the workspace and parse it."""
    path = workspace.path("draft_rules.tsv")
    write_lines(read_table(workspace.spark, data_dir, "draft_rule_lines"), path)
    return read_rule_file(workspace.spark, path)


def create_working_copy(
    workspace: Workspace, data_dir: str, table: str, **limits: int
) -> PartitionedTable:
    """Copy an input table's rows into a partitioned result table in the workspace."""
    working_copy = get_or_create_result_table(
        workspace.spark, workspace.table(table), **limits
    )
    working_copy.append(read_table(workspace.spark, data_dir, table))
    return working_copy


def union_with_source_tag(tag_column: str, **dfs: DataFrame) -> DataFrame:
    """Union the result columns of several DataFrames, storing each one's keyword name in ``tag_column``."""
    tagged_dfs = (
        df.select(lit(name).alias(tag_column), *RESULT_COLUMNS)
        for name, df in dfs.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
