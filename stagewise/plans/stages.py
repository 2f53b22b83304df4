"""Stage duration queries: intervals, bottlenecks, dwell time statistics and slowdowns."""

from pyspark.sql import DataFrame, SparkSession

from stagewise.analytics import dwell
from stagewise.operators import lifecycle
from stagewise.sources.tables import read_orders_and_logs, read_table

# Process definition for the web shop's event log: each user is a case, and errors count as idle time.
USER_JOURNEY = lifecycle.Process(
    case="user_id",
    stage="event_type",
    time="ts",
    tie_break=("event_id",),
    milestones={"signup_at": "signup", "purchase_at": "purchase"},
    flags={"had_error": "error"},
    idle_stages=("error",),
)


def event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to each order's log events."""
    return lifecycle.sequence_events(read_table(spark, data_dir, "raw_logs"))


def stage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each log event with the order's next event and compute the hours between them."""
    return lifecycle.build_stage_intervals(read_table(spark, data_dir, "raw_logs"))


def stage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each order's active intervals by descending duration."""
    return lifecycle.rank_stages(read_table(spark, data_dir, "raw_logs"))


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log to one row per order with milestone timestamps, exception flags and total active hours."""
    timeline = lifecycle.build_timeline(read_table(spark, data_dir, "raw_logs"))
    return timeline.drop("events", "bottleneck_stage", "bottleneck_hours")


def event_log_bottlenecks(
    spark: SparkSession, data_dir: str, process: lifecycle.Process = USER_JOURNEY
) -> DataFrame:
    """Compute milestones and bottlenecks for the ``events`` log, using the columns and stages in ``process``."""
    timeline = lifecycle.build_timeline(
        lifecycle.entries(read_table(spark, data_dir, "events"), process), process
    )
    return timeline.withColumnRenamed("total_active_hours", "active_hours").fillna(
        0, "active_hours"
    )


def team_stage_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration per team and stage, and count the orders for which that stage is the bottleneck."""
    return dwell.team_bottlenecks(*read_orders_and_logs(spark, data_dir))


def approx_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail percentiles of dwell time per team and stage."""
    return dwell.approximate_percentiles(
        dwell.compute_dwell_times(*read_orders_and_logs(spark, data_dir))
    )


def dwell_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose dwell time is a high outlier for their team and stage."""
    return dwell.find_dwell_outliers(
        dwell.compute_dwell_times(*read_orders_and_logs(spark, data_dir))
    )


def dwell_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline dwell time and upper control limit per team and stage."""
    return dwell.compute_control_limits(
        dwell.compute_dwell_times(*read_orders_and_logs(spark, data_dir))
    )


def slowdown_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate team and region slowdown factors for each stage."""
    return dwell.fit_slowdown_factors(
        dwell.compute_dwell_times(*read_orders_and_logs(spark, data_dir))
    )


def slowdown_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date of the strongest change point in dwell time per team and stage."""
    return dwell.detect_change_points(
        dwell.compute_dwell_times(*read_orders_and_logs(spark, data_dir))
    )
