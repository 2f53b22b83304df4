"""Order plan queries: planned durations, the projected log and plan-versus-actual comparison."""

from pyspark.sql import DataFrame, SparkSession

from stagewise.analytics import schedule
from stagewise.sources.tables import read_tables


def planned_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's planned stage durations, adjusted for the slow team and the delivery region."""
    return schedule.planned_durations(
        *read_tables(spark, data_dir, "raw_orders", "order_plans")
    )


def projected_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each plan's stage timestamps, including any expected hold or cancellation, in the stage log format."""
    return schedule.build_projected_log(
        *read_tables(spark, data_dir, "raw_orders", "order_plans")
    )


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual stage timestamps to show where orders fell behind schedule."""
    return schedule.plan_vs_actual(
        *read_tables(spark, data_dir, "raw_orders", "raw_logs", "order_plans")
    )
