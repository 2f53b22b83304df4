"""String expressions for order IDs, name normalization and display formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
)

from stagewise.functions.columns import ColumnOrName, column
from stagewise.functions.rounding import divide_rounded, rounded_percent


def format_order_id(number: ColumnOrName) -> Column:
    """Format an order ID as ``ORD-`` plus the number, zero-padded to five digits and never truncated."""
    return format_string("ORD-%05d", number)


def parse_order_number(order_id: ColumnOrName) -> Column:
    """Extract the number from an order ID; null if the ID is malformed."""
    return regexp_extract(order_id, r"\AORD-([0-9]{1,18})\z", 1).try_cast("long")


def normalize_name(name: ColumnOrName) -> Column:
    """Strip everything but ASCII letters and digits from a name and lowercase it."""
    return lower(regexp_replace(name, "[^A-Za-z0-9]+", ""))


def format_tenths(tenths: ColumnOrName) -> Column:
    """Format integer tenths with one decimal place, like ``41.5``."""
    return (column(tenths) / 10).cast("decimal(19,1)").cast("string")


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, like ``12,345``."""
    return format_number(count, 0)


def format_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Format a percentage like ``55.0%``; null if ``total`` is 0."""
    return when(
        column(total) > 0, format_string("%.1f%%", rounded_percent(part, total))
    )


def format_mean_hours(total_hundredths: ColumnOrName, count: ColumnOrName) -> Column:
    """Format a mean duration like ``80 hrs``; null if ``count`` is 0."""
    return concat(
        divide_rounded(total_hundredths, column(count) * 100).cast("string"),
        lit(" hrs"),
    )
