"""Buyer queries: order value, service levels, distinct counts and name clustering."""

from pyspark.sql import DataFrame, SparkSession

from stagewise.analytics import buyers
from stagewise.operators.fact import build_order_outcomes
from stagewise.sources.tables import read_orders_and_logs, read_table


def buyer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by order value, with their cumulative share and service metrics."""
    return buyers.build_buyer_scorecard(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def buyer_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each buyer's streaks of three or more consecutive SLA breaches."""
    return buyers.find_breach_streaks(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 28-day and cumulative distinct buyer counts per region."""
    return buyers.estimate_distinct_buyers(read_table(spark, data_dir, "raw_orders"))


def buyer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyer names that differ only by case, punctuation or typos."""
    return buyers.cluster_buyer_names(read_table(spark, data_dir, "raw_orders"))
