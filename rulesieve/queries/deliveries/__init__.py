"""Deliveries, features and audits for customer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rulesieve.operators import cohort_audits, cohort_features, cohorts
from rulesieve.plans import deliveries, erasure
from rulesieve.queries import inputs
from rulesieve.sinks.partitioned import PartitionedTable, get_or_create_result_table
from rulesieve.sources import selections
from rulesieve.sources.label_codes import label_codes_from_table
from rulesieve.sources.tables import read_table
from rulesieve.storage import Workspace


def cohort_extract_job(
    spark: SparkSession, data_dir: str, name: str = "loan_b01"
) -> DataFrame:
    """Overwrite a delivery with the master rows in each phone's look-back months, and return the customer table."""
    target = _customer_table(spark, data_dir)
    deliveries.deliver(
        inputs.master_hits(spark, data_dir),
        inputs.load_cohort(spark, data_dir, name),
        name,
        target,
    )
    return target.read()


def cohort_refresh_dates(
    spark: SparkSession,
    data_dir: str,
    name: str = "loan_b01",
    date_pattern: str = "2021-1[12]",
) -> DataFrame:
    """Refresh only the relabelled dates of a delivery, and return the customer table."""
    target = _customer_table(spark, data_dir)
    cohort = inputs.load_cohort(spark, data_dir, name)
    date_filter = selections.dates_matching(date_pattern)
    deliveries.deliver(
        inputs.master_hits(spark, data_dir), cohort, name, target, date_filter
    )
    return target.read()


def cohort_extract_stepped_job(
    spark: SparkSession, data_dir: str, name: str = "loan_b01"
) -> DataFrame:
    """Build and return a delivery using month-by-month stepping, which can miss the last month."""
    target = _customer_table(spark, data_dir)
    deliveries.deliver_stepped(
        inputs.master_hits(spark, data_dir),
        inputs.load_cohort(spark, data_dir, name),
        name,
        target,
    )
    return target.read(selections.upload(name))


def cohort_extract_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the deliveries of all cohorts in one run, and return the customer table."""
    target = _customer_table(spark, data_dir)
    deliveries.deliver_all_cohorts(
        inputs.master_hits(spark, data_dir), inputs.load_cohort(spark, data_dir), target
    )
    return target.read()


def cohort_withdraw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the deliveries whose cohort no longer exists, and report every delivery before and after."""
    return deliveries.drop_orphaned_deliveries(
        read_table(spark, data_dir, "cohort_members"), _customer_table(spark, data_dir)
    )


def label_then_extract(
    spark: SparkSession, data_dir: str, name: str = "bank_a0"
) -> DataFrame:
    """Label raw messages into a new master table, then extract a delivery from it."""
    rules = inputs.rules(spark, data_dir)
    workspace = Workspace(spark, "first_delivery")
    master, target = (
        get_or_create_result_table(spark, workspace.table(table))
        for table in ("master_hits", "customer_hits")
    )
    cohort = inputs.load_cohort(spark, data_dir, name)
    deliveries.label_and_deliver(
        inputs.read_messages(spark, data_dir), rules, cohort, name, master, target
    )
    return target.read()


def cohort_extract_point_in_time(
    spark: SparkSession, data_dir: str, name: str = "loan_b01"
) -> DataFrame:
    """Extract a cohort's history at day granularity to prevent leakage from after the look-back date."""
    return cohorts.extract_point_in_time(
        inputs.master_hits(spark, data_dir), inputs.load_cohort(spark, data_dir, name)
    )


def cohort_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cohort's invalid rows, phone count and required date range."""
    return cohort_audits.summarize_cohorts(
        read_table(spark, data_dir, "cohort_members")
    )


def cohort_month_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cohort's months, with the phones to extract for each month."""
    return cohort_audits.build_month_plan(inputs.load_cohort(spark, data_dir))


def cohort_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per cohort that whole-month delivery leaks after the look-back date or omits before it."""
    return cohort_audits.measure_leakage(
        inputs.master_hits(spark, data_dir), inputs.load_cohort(spark, data_dir)
    )


def cohort_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of each cohort's phones that have history, overall and per label."""
    return cohort_audits.measure_coverage(
        inputs.master_hits(spark, data_dir), inputs.load_cohort(spark, data_dir)
    )


def cohort_delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which stored deliveries no longer match the master table."""
    delivered_df, members_df = (
        read_table(spark, data_dir, table)
        for table in ("customer_hits", "cohort_members")
    )
    return cohort_audits.reconcile_deliveries(
        delivered_df, inputs.master_hits(spark, data_dir), members_df
    )


def cohort_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recency and frequency features per label for every cohort member."""
    return cohort_features.window_features(
        inputs.master_hits(spark, data_dir), inputs.load_cohort(spark, data_dir)
    )


def cohort_slot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse vector of hit counts by label code, time slot and weekend flag for each cohort member."""
    codes = label_codes_from_table(read_table(spark, data_dir, "label_codes"))
    return cohort_features.time_slot_vectors(
        inputs.master_hits(spark, data_dir), inputs.load_cohort(spark, data_dir), codes
    )


def label_information_value(
    spark: SparkSession, data_dir: str, outcome: str = "arrears", horizon_days: int = 60
) -> DataFrame:
    """Compute each label's weight of evidence for a later outcome, to select features for each lender's scorecard."""
    hits = inputs.master_hits(spark, data_dir)
    cohort = inputs.load_cohort(spark, data_dir)
    return cohort_features.information_value(hits, cohort, outcome, horizon_days)


def erase_phones(
    spark: SparkSession, data_dir: str, cohort_name: str = "cover_d02"
) -> DataFrame:
    """Delete one cohort's phones from the master table and all deliveries, and return both tables."""
    workspace = Workspace(spark, "erasure")
    members_df = read_table(spark, data_dir, "cohort_members")
    master, customer = (
        inputs.create_working_copy(workspace, data_dir, table)
        for table in ("master_hits", "customer_hits")
    )
    erasure.erase(
        members_df.filter(col("pt") == cohort_name),
        [master, customer],
        workspace.table("erasure_log"),
    )
    return inputs.union_with_source_tag(
        "table_role", master=master.read(), customer=customer.read()
    )


def _customer_table(spark: SparkSession, data_dir: str) -> PartitionedTable:
    return inputs.create_working_copy(
        Workspace(spark, "delivery"), data_dir, "customer_hits"
    )
