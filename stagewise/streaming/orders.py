"""Order-level streaming tables: current stage, stage intervals and fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from stagewise import schemas
from stagewise.domain import BACKORDERED, CANCELLED
from stagewise.operators.fact import LEAD_TIMES, with_sla_metrics
from stagewise.operators.lifecycle import (
    FULFILLMENT,
    entries,
    ever_entered,
    hours_in_stage,
    log_sort_key,
    milestone_aggregates,
    build_steps,
)
from stagewise.operators.skew import lookup_join
from stagewise.schemas import (
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    select_fields,
    build_schema,
)
from stagewise.sources.batches import DELETED
from stagewise.sources.warehouse import Warehouse
from stagewise.streaming.live import StreamingJob

_ORDER_FIELDS = ("fulfillment_team", "priority", "order_date")


class OrderStatus(StreamingJob):
    """Tracks each order's current stage with one state row per order. Late events never overwrite newer ones."""

    name = "order_status"
    rereads_batch = False

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = build_schema(
            build_schema(
                order_id=TEXT,
                current_stage=TEXT,
                stage_since=TIMESTAMP_NTZ,
                first_seen_at=TIMESTAMP_NTZ,
            ),
            log_rows=LONG,
            was_backordered=INT,
            was_cancelled=INT,
        )
        self.table = self._keyed_table(self.name, schema, ["order_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        summary_df = (
            entries(stream_df)
            .groupBy("order_id")
            .agg(
                F.max(log_sort_key()).alias("last"),
                F.min("timestamp").alias("first_seen_at"),
                count("*").alias("log_rows"),
                ever_entered(BACKORDERED).alias("was_backordered"),
                ever_entered(CANCELLED).alias("was_cancelled"),
            )
        )
        return summary_df.selectExpr(
            "*", "last.stage AS current_stage", "last.timestamp AS stage_since"
        )

    def publish(self, rows: DataFrame, batch: int) -> None:
        self.table.write(batch, rows)

    def read(self) -> DataFrame:
        return self.table.read()


class StreamingOrderFact(StreamingJob):
    """Computes lead times and SLA results from independent order and log streams; see :func:`union_orders_and_logs`.

    A stream-stream join would keep every log row in state. Aggregating the union keeps one row per order,
    whichever side arrives first. A cancellation deletes the order's fact row.
    """

    name = "live_fact"
    rereads_batch = False

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = select_fields(
            schemas.FACT_SCHEMA,
            "order_id",
            *_ORDER_FIELDS,
            *LEAD_TIMES,
            "was_backordered",
            "sla_stage",
        )
        self.table = self._keyed_table(self.name, schema, ["order_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        summary_df = (
            stream_df.filter("order_id IS NOT NULL")
            .groupBy("order_id")
            .agg(
                F.max("placed").alias("placed"),
                expr("bool_or(placed IS NULL) AS logged"),
                *milestone_aggregates(FULFILLMENT, "stage", "timestamp"),
            )
        )
        matched_df = summary_df.filter("logged AND placed IS NOT NULL").select(
            "*", "placed.*"
        )
        return with_sla_metrics(matched_df).withColumn(
            DELETED, expr("was_cancelled = 1")
        )

    def publish(self, rows: DataFrame, batch: int) -> None:
        self.table.write(batch, rows)

    def read(self) -> DataFrame:
        return self.table.read()


def union_orders_and_logs(orders_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Union both streams as input for :class:`StreamingOrderFact`. Order rows carry the ``placed`` struct."""
    placed_df = orders_df.select("order_id", struct(*_ORDER_FIELDS).alias("placed"))
    return placed_df.unionByName(
        logs_df.select(*schemas.LOG_ENTRIES_SCHEMA.names), allowMissingColumns=True
    )


class StreamingStageIntervals(StreamingJob):
    """Computes stage durations incrementally. A late row splits the interval it falls into in two.

    An order's history is unbounded, so it is kept in the output table rather than in streaming state. The table
    has one row per log entry; each order's last interval is still open and is excluded from :meth:`read`.
    """

    name = "live_intervals"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = build_schema(
            order_id=TEXT,
            from_stage=TEXT,
            to_stage=TEXT,
            entered_at=TIMESTAMP_NTZ,
            exited_at=TIMESTAMP_NTZ,
            hours_in_stage=DOUBLE,
        )
        self.table = self._keyed_table(
            self.name, schema, ["order_id", "from_stage", "entered_at"]
        )

    def publish(self, rows: DataFrame, batch: int) -> None:
        incoming_df = entries(rows).select(*schemas.LOG_ENTRIES_SCHEMA.names)
        min_times_df = incoming_df.groupBy("order_id").agg(
            F.min("timestamp").alias("since")
        )
        affected_df = (
            lookup_join(
                self.table.read(before=batch, only=min_times_df),
                min_times_df,
                "order_id",
            )
            .filter("exited_at IS NULL OR exited_at >= since")
            .selectExpr(
                "order_id",
                "from_stage AS stage",
                "entered_at AS timestamp",
                "(to_stage, exited_at) AS was",
            )
        )
        merged_df = (
            affected_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*incoming_df.columns)
            .agg(F.max("was").alias("was"))
            .persist()
        )
        try:
            changed_df = build_steps(merged_df, keep=["was"]).filter(
                "NOT was <=> (to_stage, exited_at)"
            )
            self.table.write(batch, changed_df.select("*", hours_in_stage()))
        finally:
            merged_df.unpersist()

    def read(self) -> DataFrame:
        return self.table.read().filter("to_stage IS NOT NULL")
