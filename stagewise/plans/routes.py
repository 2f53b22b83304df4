"""Order flow queries: routes, interruptions and queues."""

from pyspark.sql import DataFrame, SparkSession

from stagewise.analytics import interruptions, queues, routes
from stagewise.sources.tables import read_orders_and_logs, read_table


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each stage transition."""
    return routes.transitions(read_table(spark, data_dir, "raw_logs"))


def route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and duration of each route variant."""
    return routes.summarize_variants(read_table(spark, data_dir, "raw_logs"))


def route_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order's log for conformance to the standard route."""
    return routes.check_conformance(read_table(spark, data_dir, "raw_logs"))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stage funnel for each weekly order cohort."""
    return routes.build_stage_funnel(*read_orders_and_logs(spark, data_dir))


def stage_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that an order in each stage is eventually delivered or cancelled."""
    return routes.compute_outcome_probabilities(read_table(spark, data_dir, "raw_logs"))


def cancellation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations and lost order value by furthest stage reached and product category."""
    return interruptions.cancellation_loss(*read_orders_and_logs(spark, data_dir))


def hold_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate backorder wait times by stage and reason."""
    return interruptions.hold_attribution(read_table(spark, data_dir, "raw_logs"))


def stage_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day order backlog per team and stage."""
    return queues.daily_backlog(*read_orders_and_logs(spark, data_dir))


def team_load_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the team's queue depth (unshipped orders) at the time each order was placed."""
    return queues.queue_depth_at_order_time(*read_orders_and_logs(spark, data_dir))
