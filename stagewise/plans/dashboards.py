"""Dashboard panel queries for every saved view."""

from pyspark.sql import DataFrame, SparkSession

from stagewise.analytics.panels import (
    SavedViewsDashboard,
    get_filter_options,
    open_dashboard,
)
from stagewise.jobs.exports import export_view_details
from stagewise.operators.fact import order_fact, build_order_outcomes
from stagewise.sources.tables import read_orders_and_logs, read_table
from stagewise.sources.warehouse import FACT_TABLE, Warehouse


def dashboard_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each view's order counts and KPIs from the stored fact table, building the table if missing."""
    return _open_dashboard_from_fact(Warehouse.at(spark, out_dir), data_dir).kpis()


def dashboard_detail_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each view's orders as CSV from the stored fact table, building the table if missing."""
    warehouse = Warehouse.at(spark, out_dir)
    return export_view_details(
        warehouse, _open_dashboard_from_fact(warehouse, data_dir)
    )


def dashboard_team_ship_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each view's teams by mean time to ship, fastest first."""
    return _build_dashboard_from_raw(spark, data_dir).team_ship_time()


def dashboard_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each view's orders per day."""
    return _build_dashboard_from_raw(spark, data_dir).daily_volume()


def dashboard_sla_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each view's orders by priority and SLA status."""
    return _build_dashboard_from_raw(spark, data_dir).sla_counts()


def dashboard_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each view's share of orders per product category."""
    return _build_dashboard_from_raw(spark, data_dir).category_share()


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available filter values and date range."""
    return get_filter_options(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def _open_dashboard_from_fact(
    warehouse: Warehouse, data_dir: str
) -> SavedViewsDashboard:
    if not warehouse.has(FACT_TABLE):
        warehouse.replace(
            FACT_TABLE, order_fact(*read_orders_and_logs(warehouse.spark, data_dir))
        )
    return open_dashboard(
        warehouse, read_table(warehouse.spark, data_dir, "saved_views")
    )


def _build_dashboard_from_raw(
    spark: SparkSession, data_dir: str
) -> SavedViewsDashboard:
    """Build the dashboard directly from the raw tables.

    A single chart needs no bottleneck data, so this is cheaper than building the fact table.
    """
    outcomes_df = build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    return SavedViewsDashboard(outcomes_df, read_table(spark, data_dir, "saved_views"))
