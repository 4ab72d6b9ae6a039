"""Command-line interface. Commands read table names from a TOML file or arguments, and exit non-zero on failure."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from rulesieve.operators.calendars import days_between, sample_days
from rulesieve.operators.cohorts import LOOK_BACK_DAYS, Cohort
from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.operators.labelling import preview_hits
from rulesieve.operators.rule_checks import lint_rule_file
from rulesieve.operators.rule_diagnostics import compute_rule_funnel
from rulesieve.plans import (
    backfill,
    configured,
    deliveries,
    erasure,
    labelling,
    maintenance,
    trials,
)
from rulesieve.plans.history import RunHistory
from rulesieve.session import build_session
from rulesieve.sinks.catalog import create_table_like
from rulesieve.sinks.partitioned import PartitionedTable, get_or_create_result_table
from rulesieve.sources.config import DEFAULT_RULE_FILE, Config
from rulesieve.sources.rule_files import parse_rule_text
from rulesieve.sources.selections import (
    Partition,
    dates_matching,
    selection_from_arguments,
)
from rulesieve.sources.tables import (
    COHORT_COLUMNS,
    MESSAGE_COLUMNS,
    RESULT_COLUMNS,
    read_catalog_table,
)
from rulesieve.storage import read_text
from rulesieve.streaming.feeds import label_continuously
from rulesieve.streaming.runs import StreamRunner, read_parquet_stream

log = logging.getLogger(__name__)

DEFAULT_COHORT_TABLE = "cohort_members"

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Config, Arguments], object]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 0 on success, 1 if the job failed, or 2 for invalid arguments."""
    arguments = build_parser().parse_args(argv)
    configure_logging()
    try:
        execute(build_session(f"rulesieve {arguments.name}"), arguments)
    except Exception:
        log.exception("%s failed", arguments.name)
        return 1
    return 0


def configure_logging() -> None:
    """Enable INFO logging for job output, such as the selected and written row counts."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rulesieve").setLevel(logging.INFO)


def execute(spark: SparkSession, arguments: Arguments) -> object:
    """Run a parsed command in an existing session and return its result."""
    if arguments.config:
        config = Config.read(spark, arguments.config)
    else:
        config = Config(
            "the command line", {"rule_file": _resolve_uri(DEFAULT_RULE_FILE)}
        )
    overrides = {
        name: vars(arguments).get(name)
        for name in ("source_table", "target_table", "rule_file", "cohort_table")
    }
    if master_config := vars(arguments).get("master_config"):
        overrides["master_table"] = Config.read(spark, master_config).require(
            "target_table"
        )
    return arguments.command(spark, config.overridden(**overrides), arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rulesieve", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, command: Command, is_delivery: bool = False
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--config", type=_resolve_uri, help="TOML file that names the tables"
        )
        subparser.add_argument(
            "--target_table", help="in place of the configured one, for this call"
        )
        if is_delivery:
            subparser.add_argument(
                "--master_config",
                type=_resolve_uri,
                help="TOML file whose target_table is the master table",
            )
            subparser.add_argument(
                "--id_table",
                dest="cohort_table",
                help="the cohort table, for this call",
            )
        else:
            subparser.add_argument(
                "--source_table", help="in place of the configured one, for this call"
            )
            subparser.add_argument(
                "--rule_file",
                type=_resolve_uri,
                help="in place of the configured one, for this call",
            )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_option = add_command("create-table", _create_table)
    add_option(
        "--output",
        type=_resolve_uri,
        help="also write the table's definition to this SQL file",
    )

    add_option = add_command("label", _label)
    add_option(
        "--the_date",
        required=True,
        help="a date; a date pattern if file_no is 'all'; or 'customer' for any date",
    )
    add_option(
        "--file_no",
        required=True,
        help="a batch pattern; 'all'; or the exact name of a customer's upload",
    )
    add_option(
        "--is_test",
        type=int,
        choices=(0, 1),
        default=0,
        help="1: label everything into a table with the texts",
    )
    add_option(
        "--replace_scope",
        action="store_true",
        help="also drop selected partitions that no longer have hits",
    )

    add_option = add_command("label-recorded", _label_with_undo_log)
    add_option("--the_date", required=True, help="as for label")
    add_option("--file_no", required=True, help="as for label")

    add_option = add_command("undo", _undo)
    add_option("--run_id", required=True, type=int, help="as printed by label-recorded")

    add_option = add_command("erase", _erase)
    add_option(
        "--request_table", required=True, help="table of the mobile_id values to erase"
    )
    add_option(
        "--log_table",
        required=True,
        help="table that gets the number of erased rows per partition",
    )
    add_option(
        "--also",
        nargs="*",
        default=[],
        metavar="TABLE",
        help="result tables besides the target table",
    )

    add_option = add_command("backfill", _backfill)
    add_option("--start", required=True, type=date.fromisoformat, help="first day")
    add_option(
        "--end", required=True, type=date.fromisoformat, help="the day after the last"
    )
    add_option(
        "--progress",
        help="shared folder that records finished days, so that a restart skips them",
    )

    add_option = add_command("audit", _audit)
    add_option("--draws", required=True, type=int, help="number of days to draw")
    add_option("--seed", type=int, default=0)
    add_option(
        "--first",
        type=date.fromisoformat,
        default=backfill.AUDIT_PERIOD[0],
        help="earliest day to draw",
    )
    add_option(
        "--last",
        type=date.fromisoformat,
        default=backfill.AUDIT_PERIOD[1],
        help="latest day to draw",
    )

    add_option = add_command("deliver", _deliver, is_delivery=True)
    add_option(
        "--file_no",
        required=True,
        help="name of the delivery, and the pattern that selects its cohorts",
    )
    add_option(
        "--days", type=int, default=LOOK_BACK_DAYS, help="length of the look-back"
    )
    add_option(
        "--the_date", help="a date pattern: refresh only these dates of the delivery"
    )
    add_option(
        "--stepped",
        action="store_true",
        help="only the months that month-by-month stepping visits",
    )

    add_option = add_command("deliver-all", _deliver_all, is_delivery=True)
    add_option(
        "--days", type=int, default=LOOK_BACK_DAYS, help="length of the look-back"
    )

    add_option = add_command("stream", _stream)
    add_option(
        "--inbox",
        required=True,
        help="shared folder in which Parquet files of messages land",
    )
    add_option(
        "--progress",
        required=True,
        help="shared folder in which the stream saves its progress",
    )
    add_option(
        "--interval",
        help="how often to look for files, such as '1 minute'; without it, stop when caught up",
    )

    add_option = add_command("sample", _sample)
    add_option("--the_date", required=True)
    add_option("--file_no", required=True)
    add_option("--sample_table", required=True)

    add_option = add_command("preview", _preview)
    add_option("--rows", type=int, default=1_000)

    add_command("funnel", _funnel)
    add_command("pending", _label_pending)
    add_command("roll-out", _relabel_history)
    add_command("withdraw", _drop_orphaned_deliveries, is_delivery=True)
    add_command("compact", _compact)
    add_command("lint", _lint)
    return parser


def _create_table(
    spark: SparkSession, config: Config, arguments: Arguments
) -> PartitionedTable:
    """Create the target table if it does not exist."""
    return maintenance.deploy_result_table(spark, config, arguments.output)


def _label(
    spark: SparkSession, config: Config, arguments: Arguments
) -> tuple[str, labelling.RunReport]:
    """Label the selected batches, dates or customer upload and write the results to the target table."""
    return configured.label_from_config(
        spark,
        config,
        arguments.the_date,
        arguments.file_no,
        bool(arguments.is_test),
        arguments.replace_scope,
    )


def _label_with_undo_log(
    spark: SparkSession, config: Config, arguments: Arguments
) -> None:
    """Label the selected messages, back up the overwritten rows, and print the run id to pass to undo."""
    source_df, rules, target_table = configured.load_labelling_inputs(spark, config)
    _, selection = selection_from_arguments(arguments.the_date, arguments.file_no)
    print(
        RunHistory.of(get_or_create_result_table(spark, target_table)).label(
            source_df, selection, rules
        )
    )


def _undo(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Roll back a recorded run, preserving writes from later recorded runs."""
    RunHistory.of(PartitionedTable(spark, config.require("target_table"))).undo(
        arguments.run_id
    )


def _erase(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Delete all rows for the requested mobile_id values from the result tables."""
    request_df = read_catalog_table(
        spark, arguments.request_table, {"mobile_id": "string"}
    )
    tables = [
        PartitionedTable(spark, name)
        for name in (config.require("target_table"), *arguments.also)
    ]
    erasure.erase(request_df, tables, arguments.log_table)


def _backfill(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Backfill labels for every day in a date range."""
    source_df, rules, target_table = configured.load_labelling_inputs(spark, config)
    days = days_between(spark, arguments.start, arguments.end)
    checkpoint = (
        backfill.BackfillCheckpoint(spark, arguments.progress)
        if arguments.progress
        else None
    )
    backfill.backfill(
        source_df,
        days,
        rules,
        get_or_create_result_table(spark, target_table),
        checkpoint,
    )


def _audit(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Label a random sample of days."""
    source_df, rules, target_table = configured.load_labelling_inputs(spark, config)
    sampled_days = sample_days(
        spark, arguments.draws, arguments.first, arguments.last, arguments.seed
    )
    _print_report(
        backfill.audit_sampled_days(
            source_df,
            sampled_days,
            rules,
            get_or_create_result_table(spark, target_table),
        )
    )


def _label_pending(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Label the partitions that log_table shows as landed but not finished."""
    log_table = config.require("log_table")
    source_df, rules, target_table = configured.load_labelling_inputs(spark, config)
    _print_report(
        labelling.label_pending(
            source_df, log_table, rules, get_or_create_result_table(spark, target_table)
        )
    )


def _relabel_history(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Relabel all historical data, rewriting and listing only the partitions that change."""
    source_df, rules, target_table = configured.load_labelling_inputs(spark, config)
    _print_report(
        labelling.roll_out_rules(
            source_df, rules, get_or_create_result_table(spark, target_table)
        )
    )


def _stream(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Label incoming files as a stream, appending hits to the target table."""
    target_table = config.require("target_table")
    rules = configured.load_deployed_rules(spark, config)
    runner = StreamRunner(arguments.progress, arguments.interval)
    label_continuously(
        read_parquet_stream(spark, arguments.inbox, MESSAGE_COLUMNS),
        rules,
        target_table,
        runner,
    ).awaitTermination()


def _sample(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Copy one source partition to a sample table with the same schema, for quick rule testing."""
    source_df = configured.source(spark, config)
    create_table_like(
        spark, arguments.sample_table, like=config.require("source_table")
    )
    trials.copy_to_sample(
        source_df,
        Partition(arguments.the_date, arguments.file_no),
        arguments.sample_table,
    )


def _preview(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Print a preview of labelled source messages without writing anything."""
    _print_report(
        preview_hits(
            configured.source(spark, config),
            configured.load_deployed_rules(spark, config),
            arguments.rows,
        )
    )


def _funnel(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Print how many source messages remain after each condition of each rule."""
    _print_report(
        compute_rule_funnel(
            ensure_parallelism(configured.source(spark, config)),
            configured.load_deployed_rules(spark, config),
        )
    )


def _deliver(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Overwrite one delivery with the master_table rows in its cohort's look-back window."""
    master_df, members_df, target = _load_delivery_tables(spark, config)
    deliver = deliveries.deliver_stepped if arguments.stepped else deliveries.deliver
    dates = None if arguments.the_date is None else dates_matching(arguments.the_date)
    deliver(
        master_df,
        Cohort.of(members_df, arguments.file_no, arguments.days),
        arguments.file_no,
        target,
        dates,
    )


def _deliver_all(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Refresh the deliveries of all cohorts."""
    master_df, members_df, target = _load_delivery_tables(spark, config)
    deliveries.deliver_all_cohorts(
        master_df, Cohort.of(members_df, days=arguments.days), target
    )


def _drop_orphaned_deliveries(
    spark: SparkSession, config: Config, arguments: Arguments
) -> None:
    """Drop the deliveries whose cohort no longer exists."""
    _, members_df, target = _load_delivery_tables(spark, config)
    _print_report(deliveries.drop_orphaned_deliveries(members_df, target))


def _compact(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Compact small files in the target table."""
    compacted_partitions = maintenance.compact(
        PartitionedTable(spark, config.require("target_table"))
    )
    log.info("compacted %d partitions", compacted_partitions.count())


def _lint(spark: SparkSession, config: Config, arguments: Arguments) -> None:
    """Print lint errors in the rule file, and fail if there are any."""
    if error_count := _print_report(
        lint_rule_file(parse_rule_text(spark, read_text(spark, config.rule_file)))
    ):
        raise ValueError(f"{config.rule_file} has {error_count} faults")


def _load_delivery_tables(
    spark: SparkSession, config: Config
) -> tuple[DataFrame, DataFrame, PartitionedTable]:
    master_table = config.require("master_table")
    target_table = config.require("target_table")
    return (
        read_catalog_table(spark, master_table, RESULT_COLUMNS),
        read_catalog_table(
            spark,
            config.settings.get("cohort_table", DEFAULT_COHORT_TABLE),
            COHORT_COLUMNS,
        ),
        get_or_create_result_table(spark, target_table),
    )


def _print_report(report_df: DataFrame) -> int:
    """Print a job's report as sorted, tab-separated rows and return the row count."""
    print(*report_df.columns, sep="\t")
    row_count = 0
    for row_count, row in enumerate(
        report_df.orderBy(*report_df.columns).toLocalIterator(), 1
    ):
        print(*row, sep="\t")
    return row_count


def _resolve_uri(argument: str) -> str:
    """Resolve a path without a scheme to a local file URI, regardless of the cluster's default file system."""
    return argument if urlparse(argument).scheme else f"file:{Path(argument).resolve()}"
