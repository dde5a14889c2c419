"""Date and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, floor, trunc, weekday

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_seconds(time: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch seconds. Every day has 86,400 seconds, regardless of daylight saving."""
    # Avoid timestamp_diff, which interprets its arguments in the session time zone.
    return (time - _epoch()).cast("long")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ. Inverse of :func:`to_seconds`."""
    return _epoch() + expr("INTERVAL 1 SECOND") * seconds


def time_slot_index(seconds: Column, slot_seconds: int) -> Column:
    """Return the index of the tumbling window of ``slot_seconds`` seconds that contains the given epoch time."""
    return floor(seconds / slot_seconds)


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(day, weekday(day))


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")
