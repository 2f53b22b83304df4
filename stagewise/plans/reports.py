"""Queries for the management report and the KPI breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from stagewise.analytics import kpis, report
from stagewise.jobs import exports
from stagewise.operators.fact import order_fact, build_order_outcomes
from stagewise.sources.scratch import stash
from stagewise.sources.tables import read_orders_and_logs
from stagewise.sources.warehouse import Warehouse


def report_document(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the JSON report with all order records, and return its sections as columns of a single row."""
    fact = stash(order_fact(*read_orders_and_logs(spark, data_dir)))
    return exports.export_report(Warehouse.at(spark, out_dir), fact).selectExpr(
        "meta.generated_at",
        "meta.total_orders",
        "meta.date_range.`from` AS date_from",
        "meta.date_range.`to` AS date_to",
        "kpis",
        "charts.*",
        "filters",
    )


def report_order_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one report record per active order as JSON, newest first."""
    fact = stash(order_fact(*read_orders_and_logs(spark, data_dir)))
    return exports.export_order_records(Warehouse.at(spark, out_dir), fact)


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row: order count, date range, on-time rate, backorder rate and mean cycle time."""
    return report.kpis(build_order_outcomes(*read_orders_and_logs(spark, data_dir)))


def report_team_ship_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by mean time to ship, slowest first."""
    return report.team_ship_time(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def report_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active orders per calendar day."""
    return report.daily_volume(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def report_sla_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and breached orders in each of the three SLA tiers."""
    return report.sla_by_priority(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def report_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by number of active orders."""
    return report.category_counts(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def on_time_rate_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate per priority."""
    return kpis.on_time_rate_by_tier(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of logged orders that were cancelled."""
    return kpis.cancellation_rate(
        build_order_outcomes(
            *read_orders_and_logs(spark, data_dir), include_cancelled=True
        )
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI cube over region, priority, team and category, including all subtotals."""
    return kpis.build_kpi_cube(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def rolling_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's on-time rate over the trailing 7 and 28 days."""
    return kpis.rolling_on_time_rate(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def on_time_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each team's monthly change in on-time rate into priority mix and within-tier (pace) effects."""
    return kpis.decompose_on_time_rate_change(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the time to confirm, ship and deliver per region and priority."""
    return kpis.lead_time_percentiles(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )
