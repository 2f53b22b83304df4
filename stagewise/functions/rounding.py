"""Exact rounding, half away from zero.

One in 36 whole-second durations lies exactly halfway between two hundredths of an hour, and floating point
rounds such ties inconsistently. Hours are therefore represented as integer hundredths, ratios are rounded
using integer division, and values are converted to double only in the last step.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    negative,
    nullifzero,
    rint,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from stagewise.functions.columns import ColumnOrName, column


def divide_rounded(numerator: ColumnOrName, denominator: ColumnOrName | int) -> Column:
    """Divide integers and round to the nearest integer. Expects a positive denominator; null if it is 0."""
    numerator = column(numerator)
    denominator = (
        lit(denominator) if isinstance(denominator, int) else nullifzero(denominator)
    )
    half = shiftright(denominator, 1)
    return call_function(
        "div",
        numerator + when(numerator < 0, negative(half)).otherwise(half),
        denominator,
    )


def to_hundredths(hours: ColumnOrName) -> Column:
    """Convert a two-decimal double to integer hundredths; null for NaN."""
    return rint(column(hours) * 100).try_cast("long")


def round_to_tenth(hours: ColumnOrName) -> Column:
    """Round a two-decimal value to one decimal place; null for NaN."""
    return divide_rounded(to_hundredths(hours), 10) / 10


def mean_hours(total_hundredths: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the unrounded mean in hours of ``count`` durations summing to ``total_hundredths``; null if none."""
    return try_divide(total_hundredths, column(count) * 100)


def rounded_mean_hours(total_hundredths: ColumnOrName, count: ColumnOrName) -> Column:
    """Return :func:`mean_hours` rounded to one decimal place."""
    return divide_rounded(total_hundredths, column(count) * 10) / 10


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null if ``total`` is 0."""
    return try_divide(column(part) * 100.0, total)


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the ratio of two counts as a percentage rounded to one decimal place, or 0.0 if ``total`` is 0."""
    return zeroifnull(divide_rounded(column(part) * 1000, total)) / 10
