"""Tests for cohort lookback windows and deliveries."""

from collections import Counter

import pytest

from rulesieve.operators.cohorts import (
    Cohort,
    extract,
    extract_point_in_time,
    spanned_months,
)
from rulesieve.plans import deliveries
from rulesieve.sinks.partitioned import get_or_create_result_table
from tests.helpers import get_data_file_mtimes, make_df, make_hit, rows

MONTHS = [f"{year}-{month:02}" for year in (2021, 2022) for month in range(1, 13)]


def make_cohort_members_df(spark, *back_dates, pt="c1"):
    return make_df(
        spark,
        "cohort_members",
        ({"mobile_id": "p", "back_date": day, "pt": pt} for day in back_dates),
    )


def master(spark, *dates):
    return make_df(spark, "master_hits", (make_hit("p", day) for day in dates))


@pytest.mark.parametrize(
    ("back_date", "first", "last"),
    [
        ("2021-10-31", "2021-04", "2021-10"),
        ("2021-11-01", "2021-04", "2021-11"),
        ("2021-11-11", "2021-05", "2021-11"),
        ("2022-06-09", "2021-12", "2022-06"),
    ],
)
def test_extract_includes_full_months_starting_within_lookback_window(
    spark, back_date, first, last
):
    hits = master(spark, *(f"{month}-28" for month in MONTHS))
    extracted_df = extract(
        hits, Cohort.of(make_cohort_members_df(spark, back_date, back_date)), "c1"
    )
    assert rows(extracted_df, "the_date") == Counter(
        (f"{month}-28",) for month in MONTHS if first <= month <= last
    )


def test_point_in_time_extract_ends_at_lookback_date(spark):
    hits = master(spark, "2021-04-05", "2021-04-06", "2021-11-11", "2021-11-12")
    assert rows(
        extract_point_in_time(
            hits, Cohort.of(make_cohort_members_df(spark, "2021-11-11"))
        ),
        "age_days",
    ) == {(219,): 1, (0,): 1}


@pytest.mark.parametrize(
    ("latest", "missed"), [("2021-10-27", ["2021-10"]), ("2021-10-28", [])]
)
def test_monthly_steps_from_january_31_continue_from_february_28(spark, latest, missed):
    months = spanned_months(
        Cohort.of(make_cohort_members_df(spark, "2021-09-08", latest))
    )
    assert rows(months.filter("NOT stepped"), "year_month") == Counter(zip(missed))


def test_extract_prunes_partitions_outside_cohort_date_range(spark, workspace):
    table = get_or_create_result_table(spark, workspace.table("master"))
    table.append(master(spark, "2020-01-01", "2021-11-01"))
    master_df = table.read()
    # Corrupt a file outside the date range to verify that the extract never reads it.
    with open(
        min(get_data_file_mtimes(table)).removeprefix("file:"), "w"
    ) as out_of_range_file:
        out_of_range_file.write("damaged")
    assert rows(
        extract(
            master_df, Cohort.of(make_cohort_members_df(spark, "2021-11-11")), "c1"
        ),
        "the_date",
    ) == {("2021-11-01",): 1}


def test_delivery_is_fully_overwritten_and_dropped_when_orphaned(spark, workspace):
    target = get_or_create_result_table(spark, workspace.table("deliveries"))
    target.append(
        make_df(
            spark,
            "customer_hits",
            [
                make_hit("old", "2020-01-01", "c1"),
                make_hit("other", "2020-01-01", "c2"),
            ],
        )
    )
    mtimes_before = get_data_file_mtimes(target)
    hits = master(spark, "2021-11-01", "2021-11-01")

    deliveries.deliver(
        hits, Cohort.of(make_cohort_members_df(spark, "no date")), "c1", target
    )
    assert get_data_file_mtimes(target) == mtimes_before

    for _ in range(2):
        deliveries.deliver(
            hits, Cohort.of(make_cohort_members_df(spark, "2021-11-11")), "c1", target
        )
    assert rows(target.read(), "mobile_id", "file_no") == {
        ("p", "c1"): 2,
        ("other", "c2"): 1,
    }

    deliveries.drop_orphaned_deliveries(
        make_cohort_members_df(spark, None, pt="re_c2"), target
    )
    assert rows(target.partitions()) == {("2020-01-01", "c2"): 1}
    assert get_data_file_mtimes(target).items() < mtimes_before.items()
