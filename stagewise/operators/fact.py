"""Order performance fact table: one row per logged order with its lead times, SLA status and bottleneck.

The log is aggregated to one row per order before it is joined to the orders table, so the only join is
one-to-one and cannot be skewed. Order IDs are expected to be unique.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from stagewise import schemas
from stagewise.domain import CATEGORIES, PRIORITIES, REGIONS, TEAMS
from stagewise.functions import sla
from stagewise.functions.labels import pack_labels, unpack_labels
from stagewise.functions.times import hours_between
from stagewise.operators.lifecycle import FULFILLMENT, milestones, build_timeline

LEAD_TIMES = {
    "time_to_confirm_hours": "confirmed_at",
    "time_to_ship_hours": "shipped_at",
    "time_to_deliver_hours": "delivered_at",
}

_ORDER_LABELS = {
    "region": REGIONS,
    "fulfillment_team": TEAMS,
    "priority": PRIORITIES,
    "product_category": CATEGORIES,
}


def order_fact(
    orders: DataFrame,
    logs: DataFrame,
    include_cancelled: bool = False,
    idle_stages: Sequence[str] = FULFILLMENT.idle_stages,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the standard fact table, appending any extra order columns listed in ``keep``.

    Unshipped orders count as On-Time, and ``idle_stages`` are excluded from bottleneck selection.
    """
    summary = build_timeline(logs, replace(FULFILLMENT, idle_stages=idle_stages))
    return build_fact_from_timeline(orders, summary, include_cancelled, keep)


def build_fact_from_timeline(
    orders: DataFrame,
    summary: DataFrame,
    include_cancelled: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the :func:`order_fact` table from a per-order summary of milestones, flags and bottleneck."""
    return with_sla_metrics(
        _join_log_summary_encoded(orders, summary, include_cancelled)
    ).selectExpr(*schemas.FACT_SCHEMA.names, *keep)


def order_fact_extended(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Build the extended fact table with milestone times and bottleneck hours. Unshipped orders have no SLA status."""
    joined = _join_log_summary_encoded(
        orders, build_timeline(logs, ended_by="hundredths"), include_cancelled=False
    )
    return with_sla_metrics(joined, sla.verdict_once_shipped).selectExpr(
        *schemas.EXTENDED_FACT_SCHEMA.names
    )


def build_order_outcomes(
    orders: DataFrame, logs: DataFrame, include_cancelled: bool = False
) -> DataFrame:
    """Return the rows of :func:`order_fact` with milestone times instead of the bottleneck.

    Only the bottleneck requires sorting the log. Without it, the log is pre-aggregated per order before the
    shuffle, which makes this the cheaper input for any report that does not show bottlenecks.
    """
    return with_sla_metrics(
        _join_log_summary(orders, milestones(logs), include_cancelled)
    )


def shipped_orders(outcomes: DataFrame) -> DataFrame:
    """Filter outcomes to orders with a known time to ship."""
    return outcomes.filter("order_date IS NOT NULL AND shipped_at IS NOT NULL")


def with_sla_metrics(
    orders: DataFrame, sla_rule: Callable[[str, str, str], Column] = sla.verdict
) -> DataFrame:
    """Add lead times, measured from the order date, and the SLA status to orders with milestone times."""
    sla_status = sla_rule("priority", "order_date", "shipped_at")
    lead_times = {
        name: hours_between("order_date", milestone)
        for name, milestone in LEAD_TIMES.items()
    }
    return orders.withColumns(
        {
            **lead_times,
            "sla_stage": sla_status,
            "sla_breached": sla.breach_flag(sla_status),
        }
    )


def with_sla_status(fact: DataFrame) -> DataFrame:
    """Rename ``sla_stage`` to ``sla_status``, the name used in reports, unless that column already exists."""
    return (
        fact
        if "sla_status" in fact.columns
        else fact.withColumnRenamed("sla_stage", "sla_status")
    )


def _join_log_summary(
    orders: DataFrame, summary: DataFrame, include_cancelled: bool
) -> DataFrame:
    return orders.join(
        summary if include_cancelled else summary.filter("was_cancelled = 0"),
        "order_id",
    )


def _join_log_summary_encoded(
    orders: DataFrame, summary: DataFrame, include_cancelled: bool
) -> DataFrame:
    """Run :func:`_join_log_summary` with the order labels packed into one number, for tables that need them all."""
    return unpack_labels(
        _join_log_summary(
            pack_labels(orders, _ORDER_LABELS), summary, include_cancelled
        ),
        _ORDER_LABELS,
    )
