"""Column expressions for date and time strings. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    make_date,
    month,
    substr,
    substring,
    unix_date,
    weekday,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Six-hour time slots with their inclusive start times. Anything earlier is "t1".
FIRST_TIME_SLOT = "t1"
LATER_TIME_SLOTS = (("t2", "06:00:01"), ("t3", "12:00:01"), ("t4", "18:00:01"))

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?\z"
_BATCH_PATTERN = r"\Amerge_(?!0000)[0-9]{8}_"


def valid_day(column: str) -> Column:
    """Parse a ``yyyy-M-d`` string as a date, returning null if it is invalid."""
    date_str = col(column)
    return when(date_str.rlike(_DATE_PATTERN), date_str.try_cast("date"))


def valid_time(column: str) -> Column:
    """Return a valid ``yyyy-MM-dd HH:mm:ss`` string truncated to seconds, or null. Results sort chronologically."""
    timestamp_str = col(column)
    is_valid_date = timestamp_str.substr(1, 10).try_cast("date").isNotNull()
    return when(
        timestamp_str.rlike(_TIMESTAMP_PATTERN) & is_valid_date,
        timestamp_str.substr(1, 19),
    )


def wall_clock_seconds(column: str) -> Column:
    """Convert a :func:`valid_time` string to epoch seconds, ignoring time zones and daylight saving."""
    timestamp_str = col(column)
    hours, minutes, seconds = (
        timestamp_str.substr(start, 2).cast("long") for start in (12, 15, 18)
    )
    epoch_days = unix_date(timestamp_str.substr(1, 10).cast("date")).cast("long")
    return epoch_days * SECONDS_PER_DAY + hours * 3600 + minutes * 60 + seconds


def load_day(column: str) -> Column:
    """Extract the load date from a ``merge_yyyyMMdd_...`` batch name, returning null if it is invalid."""
    batch_name = col(column)
    date_str = concat_ws(
        "-", batch_name.substr(7, 4), batch_name.substr(11, 2), batch_name.substr(13, 2)
    )
    return when(batch_name.rlike(_BATCH_PATTERN), date_str.try_cast("date"))


def time_slot(column: str) -> Column:
    """Bucket a timestamp string into a six-hour slot, ``t1`` to ``t4``.

    The time part is compared as a string without parsing, so every non-null value gets a slot.
    """
    time_str = substr(col(column), lit(12))
    slot = when(time_str.isNull(), lit(None).cast("string"))
    for slot_name, start_time in reversed(LATER_TIME_SLOTS):
        slot = slot.when(time_str >= start_time, slot_name)
    return slot.otherwise(FIRST_TIME_SLOT)


def date_slot(column: str) -> Column:
    """Return a weekend flag: ``1`` for Saturday and Sunday, ``0`` for weekdays, null for invalid dates."""
    return (weekday(valid_day(column)) >= 5).cast("int").cast("string")


def month_number(day: Column | str) -> Column:
    """Return months since year 0, as an integer index for joins, ranges and offsets."""
    return year(day) * 12 + month(day) - 1


def month_start(month_index: Column) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def format_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(day, 1, 7)
