"""Data quality audits of the raw tables, and sampling for manual review."""

from pyspark.sql import DataFrame, SparkSession

from stagewise.analytics import audit
from stagewise.operators.fact import build_order_outcomes
from stagewise.sources.tables import read_orders_and_logs, read_table


def raw_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the raw tables that fail each of ten data quality checks."""
    return audit.audit_data_quality(*read_orders_and_logs(spark, data_dir))


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of order numbers missing from the order table, and count how many appear in the log."""
    return audit.find_order_number_gaps(*read_orders_and_logs(spark, data_dir))


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders resubmitted within ten minutes under a new ID."""
    return audit.find_duplicate_submissions(read_table(spark, data_dir, "raw_orders"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent order IDs in the log and the most frequent buyers in the order table."""
    orders_df, logs_df = read_orders_and_logs(spark, data_dir)
    log_heavy_hitters_df = audit.find_heavy_hitters(logs_df, "order_id").selectExpr(
        "'log_order' AS source", "*"
    )
    return log_heavy_hitters_df.union(
        audit.find_heavy_hitters(orders_df, "buyer_name").selectExpr(
            "'order_buyer'", "*"
        )
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 2% sample of active orders, stratified by team, priority and SLA status."""
    return audit.stratified_sample(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )
