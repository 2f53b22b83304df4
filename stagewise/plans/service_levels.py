"""Shipping SLA queries: breaches, overdue orders, root causes and alternative limits."""

from pyspark.sql import DataFrame, SparkSession

from stagewise.analytics import gaps, relief, service_levels
from stagewise.operators.fact import build_order_outcomes
from stagewise.sources.tables import read_orders_and_logs


def sla_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the disagreement between the SLA rules of the two fact tables."""
    return service_levels.compare_sla_rules(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def overdue_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unshipped orders that are already past their SLA deadline."""
    return service_levels.find_overdue_open_orders(
        *read_orders_and_logs(spark, data_dir)
    )


def slowest_orders_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 worst SLA breaches per team and month."""
    return service_levels.find_worst_breaches(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def breach_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the warehouse stages where each team's breached orders spent the most time."""
    return service_levels.breach_bottlenecks(*read_orders_and_logs(spark, data_dir))


def sla_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate per priority for SLA limits from 6 to 168 hours."""
    return service_levels.sweep_sla_limits(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def ship_time_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of orders still unshipped after each hour, accounting for open and cancelled orders."""
    return service_levels.ship_time_survival(*read_orders_and_logs(spark, data_dir))


def backorder_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of backorders on time to ship and SLA breaches."""
    return service_levels.backorder_impact(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def breach_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of order attributes and measure their association with SLA breaches."""
    return service_levels.find_breach_patterns(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def bottleneck_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the breaches each team would avoid if it completed one stage as fast as the other teams."""
    return relief.estimate_bottleneck_savings(*read_orders_and_logs(spark, data_dir))


def missing_stage_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute timestamps for stages missing from the log, exposing breaches hidden by a missing Shipped row."""
    return gaps.estimate_missing_stages(*read_orders_and_logs(spark, data_dir))
