"""Shipping SLA rules. Verdicts compare exact timestamps, so an order can show 24.00 hours and still be late.

The arguments are column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, when

from stagewise.domain import BREACHED, ON_TIME, SLA_HOURS, STANDARD
from stagewise.functions.columns import ColumnOrName, column


def due_at(priority: str = "priority", ordered: str = "order_date") -> Column:
    """Return the inclusive shipping deadline. An unknown or null priority defaults to Standard."""
    when_clauses = " ".join(
        f"WHEN '{tier}' THEN INTERVAL {hours} HOURS"
        for tier, hours in SLA_HOURS.items()
    )
    return expr(
        f"{ordered} + CASE {priority} {when_clauses} ELSE INTERVAL {SLA_HOURS[STANDARD]} HOURS END"
    )


def verdict(priority: str, ordered: str, shipped: str) -> Column:
    """Return Breached if shipped after the deadline, otherwise On-Time, including when a timestamp is null."""
    return when(col(shipped) > due_at(priority, ordered), BREACHED).otherwise(ON_TIME)


def verdict_once_shipped(priority: str, ordered: str, shipped: str) -> Column:
    """Apply the extended SLA rule: null for unshipped orders, and only known priorities can breach."""
    sla_verdict = when(
        col(priority).isin(*SLA_HOURS), verdict(priority, ordered, shipped)
    ).otherwise(ON_TIME)
    return when(isnotnull(shipped), sla_verdict)


def breach_flag(sla_verdict: ColumnOrName) -> Column:
    """Return 1 for Breached, 0 for any other verdict, and null for a null verdict."""
    return (column(sla_verdict) == BREACHED).cast("int")
