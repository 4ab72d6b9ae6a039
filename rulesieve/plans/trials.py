"""Trial runs for testing rules before deployment."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.operators.labelling import get_labelled_rows
from rulesieve.operators.rule_checks import split_valid_rules
from rulesieve.operators.rule_diagnostics import count_rule_hits
from rulesieve.operators.rules import RuleSet
from rulesieve.operators.sampling import sample_messages
from rulesieve.plans.labelling import label_to_test_table
from rulesieve.sinks.catalog import (
    drop_table,
    quote_table_name,
    rename_table,
    replace_table,
)
from rulesieve.sinks.partitioned import PartitionedTable, build_table_ddl
from rulesieve.sources.rule_files import RuleFile
from rulesieve.sources.selections import Partition
from rulesieve.sources.tables import MESSAGE_COLUMNS

log = logging.getLogger(__name__)


def copy_to_sample(
    source_df: DataFrame, partition: Partition, sample_table: str
) -> PartitionedTable:
    """Overwrite one partition of a sample table, creating the table with the source columns if needed."""
    spark = source_df.sparkSession
    column_comments = dict.fromkeys(MESSAGE_COLUMNS, "As in the source")
    spark.sql(
        build_table_ddl(
            sample_table, column_comments, "Source partitions kept for rule trials"
        )
    )
    sample = PartitionedTable(spark, sample_table)
    partition_filter = (col("the_date") == partition.the_date) & (
        col("file_no") == partition.file_no
    )
    sample.replace_where(partition_filter, source_df.filter(partition_filter))
    return sample


def compare_releases(
    sample_df: DataFrame, current_rules: RuleSet, next_rules: RuleSet, test_table: str
) -> DataFrame:
    """Label a sample with both rule sets and return the union of the results, tagged by ``rule_set``.

    Results are stored in ``<test_table>_before`` for the current rules and in ``test_table`` for the next rules.
    """
    spark = sample_df.sparkSession
    baseline_table = f"{test_table}_before"
    for stale_table in (test_table, baseline_table):
        drop_table(spark, stale_table)
    label_to_test_table(sample_df, current_rules, test_table)
    rename_table(spark, test_table, baseline_table)
    label_to_test_table(sample_df, next_rules, test_table)
    before_df, after_df = (
        spark.table(quote_table_name(table)).select(
            lit(rule_set).alias("rule_set"), "*"
        )
        for rule_set, table in (("current", baseline_table), ("next", test_table))
    )
    return before_df.unionByName(after_df)


def try_draft(
    source_df: DataFrame, draft: RuleFile, test_table: str, rejected_table: str
) -> DataFrame:
    """Label the source with a draft's valid rules, writing rejected rules and the reasons to ``rejected_table``."""
    valid_df, invalid_df = split_valid_rules(draft.rules)
    malformed_df = draft.misshapen.select("line_no", lit("cell_count").alias("reason"))
    rejected_df = replace_table(
        invalid_df.unionByName(malformed_df, allowMissingColumns=True), rejected_table
    )
    rules = RuleSet.from_table(valid_df, order_by="line_no")
    log.info(
        "%d draft rules run; %d are set aside in %s",
        len(rules),
        rejected_df.count(),
        rejected_table,
    )
    return replace_table(
        get_labelled_rows(ensure_parallelism(source_df), rules).select(
            "row_key", "file_no", "rule_hit"
        ),
        test_table,
    )


def estimate_rule_rates(
    source_df: DataFrame,
    rules: RuleSet,
    sample_table: str,
    scale_factor: int,
    seed: int,
) -> DataFrame:
    """Save a ``1 / scale_factor`` sample of the messages and extrapolate each rule's hit count from it."""
    sample_df = replace_table(
        sample_messages(source_df, 1 / scale_factor, seed), sample_table
    )
    return count_rule_hits(ensure_parallelism(sample_df), rules).select(
        "rule_id",
        col("fired").alias("sample_hits"),
        (col("fired") * scale_factor).alias("estimated_hits"),
    )
