"""Run the streaming jobs by replaying stored tables as streams until all input is processed.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stagewise import schemas
from stagewise.models.store import MODEL_NAMES
from stagewise.operators.skew import estimate_size_bytes
from stagewise.plans import predictions
from stagewise.sources.parallel import side_by_side
from stagewise.sources.tables import read_logs_with_updates, read_table
from stagewise.sources.warehouse import Warehouse
from stagewise.streaming.landing import LateRowRouter, LogLandingSink
from stagewise.streaming.monitors import HourlyThroughput, SlaAlerts, SlidingBreachRate
from stagewise.streaming.orders import (
    StreamingOrderFact,
    StreamingStageIntervals,
    OrderStatus,
    union_orders_and_logs,
)
from stagewise.streaming.replay import replay_as_stream, replay_update_batches
from stagewise.streaming.scoring import OrderScores, join_outcomes

_ORDER_BYTES_PER_STATE_PARTITION = 128 << 20


def stream_log_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated log events to daily partitions and quarantine incomplete rows."""
    warehouse = Warehouse.at(spark, out_dir)
    return LogLandingSink(warehouse).catch_up(
        _read_table_stream(warehouse, data_dir, "raw_logs")
    )


def stream_order_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep every order's current stage up to date."""
    warehouse = Warehouse.at(spark, out_dir)
    return OrderStatus(warehouse).catch_up(
        _read_stage_stream(warehouse, data_dir),
        _estimate_state_partitions(spark, data_dir),
    )


def stream_order_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain lead times and SLA statuses from independent streams of orders and log rows."""
    warehouse = Warehouse.at(spark, out_dir)
    combined_stream = union_orders_and_logs(
        _read_table_stream(warehouse, data_dir, "raw_orders"),
        _read_stage_stream(warehouse, data_dir),
    )
    return StreamingOrderFact(warehouse).catch_up(
        combined_stream, _estimate_state_partitions(spark, data_dir)
    )


def stream_hourly_throughput(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count stage entries per hour, team and stage."""
    warehouse = Warehouse.at(spark, out_dir)
    job = HourlyThroughput(warehouse, read_table(spark, data_dir, "raw_orders"))
    return job.catch_up(_read_stage_stream(warehouse, data_dir))


def stream_sla_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert as soon as an order misses its shipping deadline."""
    warehouse = Warehouse.at(spark, out_dir)
    job = SlaAlerts(warehouse, read_table(spark, data_dir, "raw_orders"))
    return job.catch_up(_read_stage_stream(warehouse, data_dir))


def stream_sliding_breach_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each team's breach rate over a 24-hour window that slides every six hours."""
    warehouse = Warehouse.at(spark, out_dir)
    job = SlidingBreachRate(warehouse, read_table(spark, data_dir, "raw_orders"))
    return job.catch_up(_read_stage_stream(warehouse, data_dir))


def stream_stage_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish stage durations as update batches arrive, correcting them for late-arriving rows."""
    warehouse = Warehouse.at(spark, out_dir)
    return StreamingStageIntervals(warehouse).catch_up(
        _read_delivery_stream(warehouse, data_dir)
    )


def stream_late_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route rows older than the watermark to a separate output and report lateness per update batch."""
    warehouse = Warehouse.at(spark, out_dir)
    return LateRowRouter(warehouse).catch_up(_read_delivery_stream(warehouse, data_dir))


def stream_order_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score order updates as they arrive and join the actual outcomes. Fit all models first if any is missing."""
    warehouse = Warehouse.at(spark, out_dir)
    training_jobs = (
        predictions.breach_risk_model,
        predictions.cancellation_risk_model,
        predictions.delivery_time_model,
    )
    if not all(map(warehouse.has, MODEL_NAMES.values())):
        side_by_side(
            spark,
            *(partial(job, spark, data_dir, warehouse.root) for job in training_jobs),
        )
    scores = OrderScores(warehouse).catch_up(
        _read_table_stream(warehouse, data_dir, "order_updates")
    )
    return join_outcomes(scores, read_logs_with_updates(spark, data_dir))


def _estimate_state_partitions(spark: SparkSession, data_dir: str) -> int:
    """Estimate the state partition count from the size of the orders table, as the state has one row per order.

    Spark never coalesces state partitions, and each one writes files in every micro-batch.
    """
    order_bytes = estimate_size_bytes(read_table(spark, data_dir, "raw_orders"))
    return max(
        spark.sparkContext.defaultParallelism,
        order_bytes // _ORDER_BYTES_PER_STATE_PARTITION,
    )


def _read_table_stream(warehouse: Warehouse, data_dir: str, table: str) -> DataFrame:
    return replay_as_stream(
        read_table(warehouse.spark, data_dir, table), warehouse.path(f"{table}_inbox")
    )


def _read_stage_stream(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Stream the log without its free-text columns, which most jobs do not read."""
    logs = read_table(warehouse.spark, data_dir, "raw_logs").select(
        *schemas.LOG_ENTRIES_SCHEMA.names
    )
    return replay_as_stream(logs, warehouse.path("stage_inbox"))


def _read_delivery_stream(warehouse: Warehouse, data_dir: str) -> DataFrame:
    return replay_update_batches(
        read_table(warehouse.spark, data_dir, "log_updates"),
        warehouse.path("delivery_inbox"),
    )
