"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``timestamp_diff``, ``date_trunc`` and ``date_format`` interpret these timestamps in the session time
zone, so their results shift around daylight saving transitions. These expressions use intervals and
dates instead and are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    expr,
    hour,
    lit,
    substring_index,
    weekday,
)

from stagewise.functions.columns import ColumnOrName, column

MICROS_PER_HOUR = 3_600_000_000


def moment(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed interval from ``start`` to ``end``."""
    return column(end) - column(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration in seconds as an exact decimal."""
    return interval_between(start, end).cast("decimal(18,6)")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration in integer microseconds."""
    return (seconds_between(start, end) * 1_000_000).cast("long")


def exact_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration in hours, without rounding."""
    return seconds_between(start, end) / 3600.0


def hundredths_between(start: str, end: str) -> Column:
    """Return the signed duration between two named columns in integer hundredths of an hour (36 seconds).

    Ties round away from zero. They fall on whole seconds, so fractional seconds cannot affect the result.
    """
    return expr(f"(bigint({end} - {start}) + if({end} < {start}, -18, 18)) div 36")


def hours_between(start: str, end: str) -> Column:
    """Return the signed hours between two named columns, rounded to two decimal places; null if either is null."""
    return hundredths_between(start, end) / 100


def add_hours(timestamp: ColumnOrName, hours: Column | float) -> Column:
    """Add a whole or fractional number of hours to ``timestamp``."""
    return column(timestamp) + expr("INTERVAL 1 HOUR") * hours


def add_seconds(timestamp: ColumnOrName, seconds: Column | float) -> Column:
    """Add a number of seconds to ``timestamp``."""
    return column(timestamp) + expr("INTERVAL 1 SECOND") * seconds


def to_calendar_day(timestamp: ColumnOrName) -> Column:
    """Cast ``timestamp`` to a date."""
    return column(timestamp).cast("date")


def to_year_month(timestamp: ColumnOrName) -> Column:
    """Format ``timestamp`` as ``yyyy-MM``."""
    return substring_index(to_calendar_day(timestamp).cast("string"), "-", 2)


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    day = to_calendar_day(timestamp)
    return date_sub(day, weekday(day))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return add_hours(to_calendar_day(timestamp).cast("timestamp_ntz"), hour(timestamp))


def next_midnight(day: ColumnOrName) -> Column:
    """Return midnight at the start of the following day."""
    return date_add(day, 1).cast("timestamp_ntz")


def utc_now_iso() -> Column:
    """Return the query start time as an ISO 8601 string in UTC."""
    utc_sql = "timestamp_ntz'1970-01-01' + INTERVAL 1 SECOND * unix_seconds(current_timestamp())"
    return expr(f"replace(string({utc_sql}), ' ', 'T') || '+00:00'")
