"""Calendar buckets for wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    floor,
    lit,
    map_from_arrays,
    timestamp_add,
    to_date,
)

DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24
HOURS_PER_WEEK = DAYS_PER_WEEK * HOURS_PER_DAY


def week_hour(timestamp: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167. Other buckets derive from it."""
    return F.weekday(timestamp) * HOURS_PER_DAY + F.hour(timestamp)


def weekday_of(hour_of_week: Column) -> Column:
    """Return the weekday, from 0 (Monday) to 6."""
    return floor(hour_of_week / HOURS_PER_DAY).cast("int")


def hour_of(hour_of_week: Column) -> Column:
    """Return the hour of the day."""
    return (hour_of_week % HOURS_PER_DAY).cast("int")


def slot_of(hour_of_week: Column) -> Column:
    """Return the unpadded weekday-hour key, such as ``0_2`` or ``6_23``."""
    weekday = weekday_of(hour_of_week)
    hour = hour_of(hour_of_week)
    return concat(weekday.cast("string"), lit("_"), hour.cast("string"))


TIME_BUCKETS = {"weekday": weekday_of, "hour": hour_of, "slot": slot_of}


def time_bucket_names(hour_of_week: Column) -> Column:
    """Return a map from ``weekday``, ``hour`` and ``slot`` to the corresponding bucket name."""
    names = [bucket(hour_of_week).cast("string") for bucket in TIME_BUCKETS.values()]
    return map_from_arrays(lit(list(TIME_BUCKETS)), array(*names))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which shifts hours in a DST gap."""
    return timestamp_add(
        "HOUR", F.hour(timestamp), to_date(timestamp).cast("timestamp_ntz")
    )


def with_calendar_columns(
    events: DataFrame, timestamp_col: str = "event_time"
) -> DataFrame:
    """Add ``weekday``, ``hour`` and ``slot`` columns, which are null for null timestamps."""
    hour_of_week = week_hour(timestamp_col)
    return events.withColumns(
        {name: bucket(hour_of_week) for name, bucket in TIME_BUCKETS.items()}
    )
