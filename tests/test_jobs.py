"""Table state after labelling jobs are rerun, interrupted and resumed."""

import re
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, udf, when

from rulesieve.operators.bounds import LimitExceeded
from rulesieve.operators.calendars import days_between, sample_days
from rulesieve.operators.cohorts import Cohort
from rulesieve.operators.reconciliation import compute_day_status
from rulesieve.plans import backfill, deliveries, labelling
from rulesieve.plans.merges import LatestResults, PhoneProfiles
from rulesieve.plans.trials import compare_releases
from rulesieve.sinks.catalog import replace_table
from rulesieve.sinks.keyed import KeyedTable
from rulesieve.sinks.partitioned import PartitionedTable, get_or_create_result_table
from rulesieve.sources import selections
from rulesieve.sources.tables import (
    MESSAGE_COLUMNS,
    PARTITION_COLUMNS,
    read_catalog_table,
)
from tests.helpers import (
    get_data_file_mtimes,
    make_df,
    make_hit,
    message,
    get_executed_plan,
    rows,
    make_rule,
    rule_set,
)

DAYS = [f"2021-11-0{day}" for day in range(1, 6)]


@pytest.fixture
def target(spark, workspace):
    return get_or_create_result_table(spark, workspace.table("hits"))


@pytest.fixture(scope="module")
def rules(spark):
    return rule_set(spark, make_rule("a", "a"), make_rule("b", "b"))


def make_messages_df(spark, *records):
    return make_df(spark, "sms_messages", records)


def stop(*_, **__):
    raise InterruptedError


def test_run_reports_undated_row_count(spark, rules, target):
    source_df = make_messages_df(
        spark,
        message("a"),
        message("x"),
        message("a", "2021-11-31"),
        message("x", None),
    )
    report = labelling.label_partitions(
        source_df, selections.select_all(), rules, target
    )
    assert (report.selected_rows, report.undated_rows, report.written_rows) == (4, 2, 1)


def test_run_recovers_from_executor_loss_between_count_and_write(
    spark, rules, target, monkeypatch
):
    original_insert = PartitionedTable.insert
    jsc = spark.sparkContext._jsc

    def insert_after_executor_loss(*args):
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_insert(*args)

    monkeypatch.setattr(PartitionedTable, "insert", insert_after_executor_loss)
    source_df = make_messages_df(
        spark, *(message("a", day) for day in DAYS * 3)
    ).repartition(2)
    labelling.label_partitions(source_df, selections.select_all(), rules, target)
    assert rows(target.read(), "the_date") == Counter(zip(DAYS * 3))


def test_backfill_reports_failed_day_and_resumes_from_checkpoint(
    spark, workspace, rules, target
):
    source_df = make_messages_df(spark, *(message("a", day) for day in DAYS))
    source_df = replace_table(source_df, workspace.table("source"))
    failing_df = source_df.withColumn(
        "msg", when(col("the_date") == DAYS[2], raise_error("lost")).otherwise("a")
    )
    days_df = days_between(spark, date(2021, 11, 1), date(2021, 11, 5))
    checkpoint_dir = workspace.path("progress")
    with pytest.raises(backfill.BackfillError, match=DAYS[2]):
        backfill.backfill(
            failing_df,
            days_df,
            rules,
            target,
            backfill.BackfillCheckpoint(spark, checkpoint_dir),
        )
    assert rows(target.read(), "the_date") == Counter(zip(DAYS[:2]))

    corrected_rules = rule_set(spark, make_rule("n", "a"))
    backfill.backfill(
        source_df,
        days_df,
        corrected_rules,
        target,
        backfill.BackfillCheckpoint(spark, checkpoint_dir),
    )
    assert rows(target.read(), "the_date", "rule_hit") == Counter(
        zip(DAYS[:4], "aann", strict=True)
    )
    assert not backfill.backfill(
        failing_df,
        days_df,
        corrected_rules,
        target,
        backfill.BackfillCheckpoint(spark, checkpoint_dir),
    )


def test_audit_writes_repeatedly_sampled_day_once(spark, rules, target):
    target.append(
        make_df(spark, "master_hits", [make_hit("p", DAYS[0], "older_batch")])
    )
    sampled_days_df = sample_days(
        spark, 12, date(2021, 11, 1), date(2021, 11, 2), seed=0
    )
    audit_df = backfill.audit_sampled_days(
        make_messages_df(spark, message("a", DAYS[0]), message("a", DAYS[4])),
        sampled_days_df,
        rules,
        target,
    )
    assert rows(audit_df, "draw_no", "the_date") == rows(sampled_days_df)
    assert set(rows(audit_df.drop("draw_no"))) == {(DAYS[0], 1, 2), (DAYS[1], 0, 0)}
    assert target.read().count() == 2


def test_partition_stays_pending_until_write_succeeds(
    spark, workspace, rules, target, monkeypatch
):
    landed_entry = {
        "log_id": 1,
        "the_date": DAYS[0],
        "file_no": "f1",
        "stage": "landed",
    }
    log_table = workspace.table("log")
    source_df = make_messages_df(spark, message("a", DAYS[0]), message("x", DAYS[0]))
    replace_table(
        make_df(
            spark,
            "batch_log",
            [landed_entry | {"logged_at": datetime(2021, 11, 2, tzinfo=UTC)}],
        ),
        log_table,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "insert", stop)
        labelling.label_pending(source_df, log_table, rules, target)
    assert rows(
        labelling.label_pending(source_df, log_table, rules, target)
    ) == Counter([(DAYS[0], "f1", 2, 1, 1)])
    assert labelling.label_pending(source_df, log_table, rules, target).isEmpty()


def test_rollout_writes_only_changed_partitions(spark, rules, target):
    source_df = make_messages_df(spark, *map(message, ["a", "b", "c", "ab"], DAYS))
    labelling.label_partitions(source_df, selections.select_all(), rules, target)
    unchanged_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(target).items()
        if DAYS[0] in path
    }
    changes_df = labelling.roll_out_rules(
        source_df, rule_set(spark, make_rule("a", "a"), make_rule("c", "c")), target
    )
    expected_outcomes = {DAYS[1]: "dropped", DAYS[2]: "created", DAYS[3]: "replaced"}
    assert rows(changes_df, "the_date", "outcome") == Counter(expected_outcomes.items())
    assert rows(target.read(), "the_date", "rule_hit") == Counter(
        [(DAYS[0], "a"), (DAYS[2], "c"), (DAYS[3], "a")]
    )
    assert unchanged_mtimes.items() < get_data_file_mtimes(target).items()


def test_release_comparison_is_idempotent(spark, workspace, rules):
    revised_rules = rule_set(spark, make_rule("n", "a"))
    sample_df = make_messages_df(spark, message("a"))
    for _ in range(2):
        comparison_df = compare_releases(
            sample_df, rules, revised_rules, workspace.table("trial")
        )
        assert rows(comparison_df, "rule_set", "rule_hit") == Counter(
            [("current", "a"), ("next", "n")]
        )


@pytest.mark.parametrize("order", [("f1", "f2", "f2"), ("f2", "f1")])
def test_merge_keeps_latest_record_regardless_of_batch_order(
    spark, workspace, rules, order
):
    texts_by_batch = {
        "f1": {"kept": "a", "corrected": "a", "withdrawn": "a"},
        "f2": {"corrected": "b", "withdrawn": None},
    }
    results = LatestResults.create(spark, workspace.table("latest"))
    for batch in order:
        records = (
            message(text, file_no=batch, row_key=key)
            for key, text in texts_by_batch[batch].items()
        )
        results.merge(make_messages_df(spark, *records), rules)
    assert rows(results.table.read(), "row_key", "rule_hit") == Counter(
        [("kept", "a"), ("corrected", "b")]
    )


def test_profiles_count_each_partition_once_across_failures_and_reruns(
    spark, workspace, rules, monkeypatch
):
    profiles = PhoneProfiles.create(spark, workspace.table("profiles"))
    profiles.merge_hits(make_df(spark, "master_hits", [make_hit("p", rule_hit="a")]))
    source_df = make_messages_df(spark, message("a"), message("a", "2021-11-6"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", stop)
        profiles.merge_messages(source_df, rules)
    for _ in range(2):
        profiles.merge_messages(source_df, rules)
    assert rows(profiles.table.read()) == Counter(
        [("p", "a", 2, 1, date(2021, 11, 6), date(2021, 11, 11))]
    )


def test_merge_deduplicates_within_batch_despite_partial_replay(
    spark, workspace, rules
):
    results = LatestResults.create(spark, workspace.table("latest"))
    for texts in ("ab", "a"):
        results.merge(make_messages_df(spark, *map(message, texts)), rules)
    assert rows(results.table.read(), "rule_hit") == {("b",): 1}


def test_partitions_with_only_null_phones_are_marked_merged(spark, workspace, rules):
    profiles = PhoneProfiles.create(spark, workspace.table("profiles"))
    profiles.merge_hits(make_df(spark, "master_hits", [make_hit(None)]))
    profiles.merge_messages(make_messages_df(spark, message("a")), rules)
    assert profiles.table.read().isEmpty()


def test_profiles_scan_only_new_partitions(spark, workspace, rules):
    profiles = PhoneProfiles.create(spark, workspace.table("profiles"))
    source_table = workspace.table("source")
    for day in DAYS[:2]:
        make_messages_df(spark, message("a", day)).write.saveAsTable(
            source_table, mode="append", partitionBy=PARTITION_COLUMNS
        )
        profiles.merge_messages(
            read_catalog_table(spark, source_table, MESSAGE_COLUMNS), rules
        )
        # Corrupt the files already merged so that reading one again fails.
        for file_uri in spark.table(source_table).inputFiles():
            Path(file_uri.removeprefix("file:")).write_bytes(
                b"made-up bytes that are not Parquet"
            )
    assert rows(profiles.table.read(), "hits") == {(2,): 1}


@pytest.mark.parametrize("job", ["backfill", "replace_scope", "deliver", "bulk"])
def test_partition_limit_fails_only_bulk_run_and_rows_are_read_once(
    spark, workspace, rules, job
):
    target = get_or_create_result_table(
        spark, workspace.table("hits"), max_partitions=4
    )
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda text: read_count.add(1) or text, "string"
    ).asNondeterministic()
    source_df = make_messages_df(
        spark,
        *(message("a", day, f"f{batch}") for day in DAYS[:4] for batch in range(4)),
    )
    source_df = source_df.withColumn("msg", count_reads_udf("msg"))
    if job == "backfill":
        backfill.backfill(
            source_df,
            days_between(spark, date(2021, 11, 1), date(2021, 11, 5)),
            rules,
            target,
        )
    elif job == "replace_scope":
        labelling.label_partitions(
            source_df, selections.select_all(), rules, target, replace_scope=True
        )
    elif job == "deliver":
        cohort = Cohort.of(
            make_df(
                spark,
                "cohort_members",
                [{"mobile_id": "p", "back_date": DAYS[0], "pt": "c"}],
            )
        )
        customer_table = get_or_create_result_table(
            spark, workspace.table("customer"), max_partitions=3
        )
        deliveries.label_and_deliver(
            source_df, rules, cohort, "c", target, customer_table
        )
        assert customer_table.read().count() == 16
    else:
        with pytest.raises(LimitExceeded):
            labelling.label_partitions(
                source_df, selections.select_all(), rules, target
            )
    assert (read_count.value, target.read().count()) == (16, 0 if job == "bulk" else 16)


def test_backfill_propagates_source_schema_error_unwrapped(spark, rules, target):
    days_df = days_between(spark, date(2021, 11, 1), date(2021, 11, 5))
    with pytest.raises(AnalysisException):
        backfill.backfill(make_messages_df(spark).drop("msg"), days_df, rules, target)


@pytest.mark.parametrize("splits", [1, 20])
def test_file_count_of_test_table_depends_on_hit_count(spark, workspace, rules, splits):
    source_df = make_messages_df(
        spark, *(message(text) for text in "ax" * 1_500)
    ).repartition(splits)
    labelling.label_to_test_table(
        source_df, rules, workspace.table("test"), rows_per_file=500
    )
    rows_per_file = rows(spark.table(workspace.table("test")), "_metadata.file_name")
    assert list(rows_per_file.values()) == pytest.approx([500] * 3, abs=20)


def test_day_status_prunes_partitions_to_requested_days(spark, target):
    target.append(make_df(spark, "master_hits", [make_hit("p", day) for day in DAYS]))
    hits_df = spark.table(target.name)
    single_day_df = days_between(spark, date(2021, 11, 2), date(2021, 11, 3))
    status_df = compute_day_status(single_day_df, hits_df, hits_df)
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[[^\]]*>= 2021-11-02", get_executed_plan(status_df)
            )
        )
        == 2
    )
    assert [DAYS[1] in file_uri for file_uri in status_df.inputFiles()] == [True]
