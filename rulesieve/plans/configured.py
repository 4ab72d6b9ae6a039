"""Jobs whose tables and rules are specified in a configuration file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulesieve.operators.rules import RuleSet, InvalidRulesError
from rulesieve.plans.labelling import RunReport, label_to_test_table, label_partitions
from rulesieve.sinks.partitioned import get_or_create_result_table
from rulesieve.sources import selections
from rulesieve.sources.config import Config
from rulesieve.sources.rule_files import parse_rule_text
from rulesieve.sources.tables import MESSAGE_COLUMNS, read_catalog_table
from rulesieve.storage import read_text


def source(spark: SparkSession, config: Config) -> DataFrame:
    return read_catalog_table(spark, config.require("source_table"), MESSAGE_COLUMNS)


def load_deployed_rules(spark: SparkSession, config: Config) -> RuleSet:
    """Load the configured rule file. Malformed lines fail the job rather than being skipped."""
    rule_file = parse_rule_text(spark, read_text(spark, config.rule_file))
    if malformed := rule_file.misshapen.first():
        raise InvalidRulesError(
            f"line {malformed.line_no} of {config.rule_file} has {malformed.cell_count} cells"
        )
    return RuleSet.from_table(rule_file.rules, order_by="line_no")


def load_labelling_inputs(
    spark: SparkSession, config: Config
) -> tuple[DataFrame, RuleSet, str]:
    """Return the source, rules and target table name, validating all three before anything is written."""
    return (
        source(spark, config),
        load_deployed_rules(spark, config),
        config.require("target_table"),
    )


def label_from_config(
    spark: SparkSession,
    config: Config,
    the_date: str,
    file_no: str,
    is_test: bool = False,
    replace_scope: bool = False,
) -> tuple[str, RunReport]:
    """Run the labelling mode selected by the arguments, and return the mode name and run report."""
    messages, rules, target_name = load_labelling_inputs(spark, config)
    mode, selection = selections.selection_from_arguments(the_date, file_no, is_test)
    if is_test:
        return mode, label_to_test_table(messages, rules, target_name)
    return mode, label_partitions(
        messages,
        selection,
        rules,
        get_or_create_result_table(spark, target_name),
        replace_scope,
    )
