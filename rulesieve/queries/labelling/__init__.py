"""Message labelling queries and the jobs that write their results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rulesieve import cli
from rulesieve.functions.calendar import date_slot, time_slot
from rulesieve.functions.literals import create_literal_df
from rulesieve.operators.calendars import days_between, sample_days
from rulesieve.operators.distribution import ensure_parallelism
from rulesieve.operators.labelling import build_hit_rows, preview_hits
from rulesieve.plans import backfill, labelling, maintenance, trials
from rulesieve.plans.history import RunHistory
from rulesieve.plans.merges import LatestResults, PhoneProfiles
from rulesieve.queries import inputs
from rulesieve.sinks.catalog import replace_table
from rulesieve.sinks.partitioned import PartitionedTable, get_or_create_result_table
from rulesieve.sources import selections
from rulesieve.sources.config import Config, write_toml
from rulesieve.sources.rule_files import write_rule_file
from rulesieve.sources.selections import Partition
from rulesieve.sources.tables import read_table, register_table
from rulesieve.storage import Workspace, materialize

# CLI arguments as (the_date, file_no, is_test): one call per run mode, plus one that selects no rows.
EXAMPLE_CALLS = (
    ("2021-11-11", "L0", 0),
    ("-11-1", "all", 0),
    ("customer", "merge_20211112_0001_L0", 0),
    ("customer", "all", 0),
    ("$", "unused", 1),
)


def label_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every message and add its time-of-day and weekend slots."""
    rules = inputs.rules(spark, data_dir)
    messages = inputs.read_messages(spark, data_dir)
    labelling.report_selection(messages)
    return build_hit_rows(ensure_parallelism(messages), rules)


def message_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-of-day slot and weekend flag for every message, labelled or not."""
    slot_columns = {
        "time_slot": time_slot("event_time"),
        "date_slot": date_slot("the_date"),
    }
    return (
        inputs.read_messages(spark, data_dir)
        .select("row_key", "event_time", "the_date")
        .withColumns(slot_columns)
    )


def read_file_batch(
    spark: SparkSession, data_dir: str, file_no: str = "merge_20211112_0001_L0"
) -> DataFrame:
    """Read one load batch across all its date partitions."""
    return inputs.read_messages(spark, data_dir).filter(
        selections.dated_rows_of_batch(file_no)
    )


def hit_preview(spark: SparkSession, data_dir: str, rows: int = 1_000) -> DataFrame:
    """Preview labelled messages for manual review."""
    return preview_hits(
        inputs.read_messages(spark, data_dir), inputs.rules(spark, data_dir), rows
    )


def label_batch_job(
    spark: SparkSession,
    data_dir: str,
    the_date: str = "2021-11-11",
    file_pattern: str = "_000[125]_L0",
) -> DataFrame:
    """Label one day's matching batches into the master table, and return that table."""
    return _label_into(
        spark, data_dir, selections.batches_of_day(the_date, file_pattern)
    )


def label_bulk_job(
    spark: SparkSession, data_dir: str, date_pattern: str = "2021-1[12]"
) -> DataFrame:
    """Label every batch of the matching dates into the master table, and return that table."""
    return _label_into(spark, data_dir, selections.dates_matching(date_pattern))


def label_customer_job(
    spark: SparkSession, data_dir: str, file_no: str = "loan_b01"
) -> DataFrame:
    """Label all dates of one customer's upload into the customer table, and return that table."""
    return _label_into(
        spark,
        data_dir,
        selections.upload(file_no),
        source="customer_messages",
        target="customer_hits",
    )


def relabel_replace_scope(
    spark: SparkSession, data_dir: str, date_pattern: str = "2021-10-2|2021-11-11"
) -> DataFrame:
    """Relabel the matching dates with the next rules, dropping any stale partitions for those dates."""
    return _label_into(
        spark,
        data_dir,
        selections.dates_matching(date_pattern),
        "next_rules",
        replace_scope=True,
    )


def label_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the whole source into a test table that includes each hit's message text and event time."""
    table = Workspace(spark, "label_test").table("test_hits")
    labelling.label_to_test_table(
        inputs.read_messages(spark, data_dir), inputs.rules(spark, data_dir), table
    )
    return spark.table(table)


def backfill_job(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2021, 10, 15),
    end: date = date(2021, 11, 12),
) -> DataFrame:
    """Backfill the master table from ``start`` (inclusive) to ``end`` (exclusive), and return that table."""
    rules = inputs.rules(spark, data_dir)
    target = inputs.create_working_copy(
        Workspace(spark, "backfill"), data_dir, "master_hits"
    )
    backfill.backfill(
        inputs.read_messages(spark, data_dir),
        days_between(spark, start, end),
        rules,
        target,
    )
    return target.read()


def random_dates_job(
    spark: SparkSession, data_dir: str, draws: int = 30, seed: int = 0
) -> DataFrame:
    """Label randomly sampled days into the master table, and return row counts per draw."""
    rules = inputs.rules(spark, data_dir)
    target = inputs.create_working_copy(
        Workspace(spark, "audit"), data_dir, "master_hits"
    )
    days = sample_days(spark, draws, *backfill.AUDIT_PERIOD, seed)
    return backfill.audit_sampled_days(
        inputs.read_messages(spark, data_dir), days, rules, target
    )


def label_pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the partitions that received data since they were last labelled, and return their row counts."""
    rules = inputs.rules(spark, data_dir)
    workspace = Workspace(spark, "pending")
    target = inputs.create_working_copy(workspace, data_dir, "master_hits")
    log_table = workspace.table("batch_log")
    replace_table(read_table(spark, data_dir, "batch_log"), log_table)
    return labelling.label_pending(
        inputs.read_messages(spark, data_dir), log_table, rules, target
    )


def relabel_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label with the current rules, then roll out the next rules and list the partitions that change."""
    current_rules = inputs.rules(spark, data_dir)
    next_rules = inputs.rules(spark, data_dir, "next_rules")
    messages = inputs.read_messages(spark, data_dir)
    target = get_or_create_result_table(
        spark, Workspace(spark, "roll_out").table("hits")
    )
    labelling.label_partitions(
        messages, selections.select_all(), current_rules, target, any_number=True
    )
    return labelling.roll_out_rules(messages, next_rules, target)


def rule_trial_job(
    spark: SparkSession,
    data_dir: str,
    the_date: str = "2021-11-11",
    file_no: str = "merge_20211111_0002_L0",
) -> DataFrame:
    """Copy one partition to a sample table and label it with the current and the next rules."""
    current_rules = inputs.rules(spark, data_dir)
    next_rules = inputs.rules(spark, data_dir, "next_rules")
    workspace = Workspace(spark, "rule_trial")
    messages = inputs.read_messages(spark, data_dir)
    sample = trials.copy_to_sample(
        messages, Partition(the_date, file_no), workspace.table("sample")
    )
    return trials.compare_releases(
        sample.read(), current_rules, next_rules, workspace.table("test_hits")
    )


def run_from_config(
    spark: SparkSession,
    data_dir: str,
    calls: tuple[tuple[str, str, int], ...] = EXAMPLE_CALLS,
) -> DataFrame:
    """Run each CLI call with its own config file and empty target table, and return a summary row per call."""
    workspace = Workspace(spark, "configured")
    source_table = register_table(
        spark, data_dir, "sms_messages", workspace.table("messages")
    )
    write_rule_file(
        read_table(spark, data_dir, "label_rules"), workspace.path("rules.tsv")
    )
    summary_rows = []
    for call_no, (the_date, file_no, is_test) in enumerate(calls, 1):
        config_path = workspace.path(f"call_{call_no}.toml")
        write_toml(
            spark,
            config_path,
            {
                "source_table": source_table,
                "target_table": workspace.table(f"hits_{call_no}"),
            },
        )
        options = [
            f"--config={config_path}",
            f"--the_date={the_date}",
            f"--file_no={file_no}",
            f"--is_test={is_test}",
        ]
        mode, report = cli.execute(
            spark, cli.build_parser().parse_args(["label", *options])
        )
        summary_rows.append(
            (
                call_no,
                mode,
                report.selected_rows,
                report.written_rows,
                report.written_partitions,
            )
        )
    schema = "call_no int, run_mode string, selected_rows bigint, written_rows bigint, written_batches bigint"
    return create_literal_df(spark, summary_rows, schema)


def run_from_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run label, test and delivery jobs with table names as CLI arguments, and return the three target tables."""
    workspace = Workspace(spark, "one_off")
    messages_table, uploads_table, members_table = (
        register_table(spark, data_dir, name, workspace.table(name))
        for name in ("sms_messages", "customer_messages", "cohort_members")
    )
    master_table, test_table, customer_table, id_table = map(
        workspace.table, ("master", "test", "customer", "one_off_members")
    )
    rule_file, master_config, customer_config = map(
        workspace.path, ("rules.tsv", "master.toml", "customer.toml")
    )
    write_rule_file(read_table(spark, data_dir, "label_rules"), rule_file)
    write_toml(spark, master_config, {"target_table": master_table})
    write_toml(
        spark,
        customer_config,
        {"target_table": customer_table, "cohort_table": members_table},
    )
    replace_table(spark.table(members_table).filter(col("pt") == "loan_b02"), id_table)

    label_args = ["label", f"--rule_file={rule_file}", "--the_date=$", "--file_no=all"]
    deliver_args = [
        "deliver",
        f"--config={customer_config}",
        f"--master_config={master_config}",
    ]
    for argv in (
        [
            *label_args,
            f"--source_table={messages_table}",
            f"--target_table={master_table}",
        ],
        [
            *label_args,
            f"--source_table={uploads_table}",
            f"--target_table={test_table}",
            "--is_test=1",
        ],
        [*deliver_args, "--file_no=loan_b0", f"--id_table={id_table}"],
        [*deliver_args, "--file_no=bank_a01"],
    ):
        cli.execute(spark, cli.build_parser().parse_args(argv))
    master_df, customer_df = (
        PartitionedTable(spark, name).read() for name in (master_table, customer_table)
    )
    return inputs.union_with_source_tag(
        "table_role",
        master=master_df,
        test=spark.table(test_table),
        customer=customer_df,
    )


def undo_label_run(
    spark: SparkSession,
    data_dir: str,
    bad_dates: str = "2021-10",
    later_dates: str = "2021-10-3|2021-11-0",
) -> DataFrame:
    """Roll back a run that used bad rules, preserving a later run's writes; return the table before and after."""
    good_rules = inputs.rules(spark, data_dir)
    bad_rules = inputs.rules(spark, data_dir, "next_rules")
    messages = inputs.read_messages(spark, data_dir)
    target = inputs.create_working_copy(
        Workspace(spark, "undo"), data_dir, "master_hits"
    )
    bad_run = RunHistory.of(target).label(
        messages, selections.dates_matching(bad_dates), bad_rules
    )
    RunHistory.of(target).label(
        messages, selections.dates_matching(later_dates), good_rules
    )
    before_df = materialize(target.read())
    RunHistory.of(target).undo(bad_run)
    return inputs.union_with_source_tag(
        "table_state", before=before_df, after=target.read()
    )


def create_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the configured result table, load the stored results, redeploy it idempotently, and profile it."""
    workspace = Workspace(spark, "deploy")
    write_toml(
        spark,
        workspace.path("config.toml"),
        {"target_table": workspace.table("master_hits")},
    )
    config = Config.read(spark, workspace.path("config.toml"))
    ddl_path = workspace.path("create_table.sql")
    maintenance.deploy_result_table(spark, config, ddl_path)
    inputs.create_working_copy(workspace, data_dir, "master_hits")
    return maintenance.profile_table(
        maintenance.deploy_result_table(spark, config, ddl_path)
    )


def label_latest_delivery(
    spark: SparkSession, data_dir: str, first_merged_batch: str = "merge_20211112"
) -> DataFrame:
    """Build a table deduplicated by message from the earlier batches, then upsert the later batches."""
    rules = inputs.rules(spark, data_dir)
    messages = inputs.read_messages(spark, data_dir)
    results = LatestResults.create(
        spark, Workspace(spark, "latest").table("latest_hits")
    )
    results.merge(messages.filter(col("file_no") < first_merged_batch), rules)
    results.merge(messages.filter(col("file_no") >= first_merged_batch), rules)
    return results.table.read()


def mobile_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build totals per phone and label from the master table, then merge in unprocessed source partitions."""
    rules = inputs.rules(spark, data_dir)
    profiles = PhoneProfiles.create(
        spark, Workspace(spark, "profiles").table("profiles")
    )
    profiles.merge_hits(inputs.master_hits(spark, data_dir))
    profiles.merge_messages(inputs.read_messages(spark, data_dir), rules)
    return profiles.table.read()


def _label_into(
    spark: SparkSession,
    data_dir: str,
    selection: Column,
    rule_table: str = "label_rules",
    source: str = "sms_messages",
    target: str = "master_hits",
    replace_scope: bool = False,
) -> DataFrame:
    rules = inputs.rules(spark, data_dir, rule_table)
    messages = read_table(spark, data_dir, source)
    table = inputs.create_working_copy(Workspace(spark, "label"), data_dir, target)
    labelling.label_partitions(messages, selection, rules, table, replace_scope)
    return table.read()
