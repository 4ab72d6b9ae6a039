"""Tests for time and date slots, date parsing, date ranges and date sampling."""

from collections import Counter
from datetime import date

from rulesieve.functions.calendar import (
    date_slot,
    load_day,
    time_slot,
    valid_day,
    valid_time,
    wall_clock_seconds,
)
from rulesieve.functions.literals import create_literal_df
from rulesieve.operators.calendars import days_between, sample_days
from rulesieve.session import session_settings
from tests import brute_force
from tests.helpers import rows
from tests.odd_tables import BAD_DATES


def apply_to_texts(spark, column_func, texts):
    return dict(
        create_literal_df(spark, zip(texts), "text string")
        .select("text", column_func("text"))
        .collect()
    )


def test_time_slot_boundaries(spark):
    slot_by_time = {
        "00:00:00": "t1",
        "06:00:00": "t1",
        "06:00:01": "t2",
        "12:00:00": "t2",
        "12:00:01": "t3",
    }
    slot_by_time |= {
        "18:00:00": "t3",
        "18:00:00.5": "t3",
        "18:00:01": "t4",
        "23:59:59": "t4",
        "99:99": "t4",
    }
    expected = {
        f"2021-11-13 {time_of_day}": slot for time_of_day, slot in slot_by_time.items()
    }
    expected |= {"2021-11-13": "t1", "": "t1", None: None}
    assert apply_to_texts(spark, time_slot, expected) == expected


def test_weekend_flag(spark):
    expected = {
        "2021-11-12": "0",
        "2021-11-13": "1",
        "2021-11-7": "1",
        "2021-11-15": "0",
        "2021-11-31": None,
    }
    assert apply_to_texts(spark, date_slot, expected) == expected


def test_valid_day_accepts_only_well_formed_calendar_dates(spark):
    texts = [
        *BAD_DATES,
        None,
        "2020-2-29",
        "2021-02-29",
        "2021-11-11\n",
        "2021-11",
        "0000-01-01",
        "2021-11-11T00",
    ]
    assert apply_to_texts(spark, valid_day, texts) == {
        text: brute_force.day(text) for text in texts
    }


def test_load_day_is_parsed_from_batch_name(spark):
    expected = {
        "merge_20211112_0001_L0": date(2021, 11, 12),
        "merge_20211131_1": None,
        "x_merge_20211112_": None,
    }
    assert apply_to_texts(spark, load_day, expected) == expected


def test_time_parsing_ignores_daylight_saving(spark):
    before_gap = "2021-03-14 01:30:00"
    in_gap = "2021-03-14 02:30:00"
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        expected = {
            f"{in_gap}.25": in_gap,
            f"{in_gap}.": None,
            "2021-03-14 24:00:00": None,
        }
        assert apply_to_texts(spark, valid_time, expected) == expected
        seconds = apply_to_texts(spark, wall_clock_seconds, [before_gap, in_gap])
    assert seconds[in_gap] - seconds[before_gap] == 3600


def test_date_range_excludes_end_and_is_empty_when_reversed(spark):
    start, end = date(2020, 2, 28), date(2020, 3, 1)
    assert rows(days_between(spark, start, end)) == Counter(
        [("2020-02-28",), ("2020-02-29",)]
    )
    assert days_between(spark, start, start).isEmpty()
    assert days_between(spark, end, start).isEmpty()


def test_date_sampling_is_uniform_and_reproducible(spark):
    first, last = date(2021, 1, 1), date(2021, 1, 4)
    sample_df = sample_days(spark, 4_000, first, last, seed=3)
    daily_counts = rows(sample_df, "the_date")
    assert sorted(daily_counts) == [(f"2021-01-0{day}",) for day in (1, 2, 3, 4)]
    assert all(880 < count < 1_120 for count in daily_counts.values())
    assert rows(sample_df) == rows(sample_days(spark, 4_000, first, last, seed=3))
    assert rows(sample_df) != rows(sample_days(spark, 4_000, first, last, seed=4))
