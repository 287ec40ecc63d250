"""UTC date and time expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing ``ts``."""
    return floor(unix_seconds(ts) / seconds)


def utc_day(ts: Column | str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def week_start(ts: Column | str = "ts") -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_day(ts), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
