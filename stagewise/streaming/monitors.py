"""Streaming monitors for fulfillment operations: throughput, SLA alerts and breach rates.

Each reads the stage log as a stream and the orders as a static table.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, expr, lit, when, window

from stagewise.domain import CANCELLED, SHIPPED
from stagewise.functions import sla
from stagewise.functions.rounding import percent
from stagewise.functions.times import hour_start, moment
from stagewise.operators.lifecycle import entries, first_entry
from stagewise.operators.skew import lookup_join
from stagewise.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, build_schema
from stagewise.sources.batches import DELETED
from stagewise.sources.parallel import side_by_side
from stagewise.sources.warehouse import Warehouse
from stagewise.streaming.live import StreamingJob, folded_into, held

UNASSIGNED = "Unassigned"
OPEN = "Open"


class HourlyThroughput(StreamingJob):
    """Counts stage entries per hour, team and stage. Late rows are counted in their event-time hour."""

    name = "hourly_throughput"

    def __init__(self, warehouse: Warehouse, orders: DataFrame):
        super().__init__(warehouse)
        self._teams = orders.select("order_id", "fulfillment_team")
        schema = build_schema(
            hour_start=TIMESTAMP_NTZ,
            team=TEXT,
            stage=TEXT,
            entries=LONG,
            first_at=TIMESTAMP_NTZ,
            last_at=TIMESTAMP_NTZ,
        )
        self.table = self._keyed_table(
            self.name, schema, ["hour_start", "team", "stage"]
        )

    def publish(self, rows: DataFrame, batch: int) -> None:
        valid_df = rows.filter("stage IS NOT NULL AND timestamp IS NOT NULL").select(
            "order_id", "stage", "timestamp"
        )
        with (
            held(valid_df.select("order_id").distinct()) as order_ids_df,
            held(self._teams.join(order_ids_df, "order_id", "left_semi")) as teams_df,
        ):
            deltas_df = lookup_join(valid_df, teams_df, "order_id", "left").select(
                hour_start("timestamp").alias("hour_start"),
                coalesce("fulfillment_team", lit(UNASSIGNED)).alias("team"),
                "stage",
                expr("1L AS entries"),
                expr("timestamp AS first_at"),
                expr("timestamp AS last_at"),
            )
            aggregates = {
                "entries": F.sum("entries"),
                "first_at": F.min("first_at"),
                "last_at": F.max("last_at"),
            }
            with folded_into(self.table, batch, deltas_df, **aggregates) as totals_df:
                self.table.write(batch, totals_df)

    def read(self) -> DataFrame:
        return self.table.read()


class SlaAlerts(StreamingJob):
    """Emits an alert for every order that was neither shipped nor cancelled by its deadline.

    Deadlines are compared with the maximum event time of the whole log, so orders without events of their own
    are still detected. Each micro-batch evaluates only orders whose deadline has just passed and past-due orders
    that it ships or cancels. A late row showing that the deadline was met retracts the alert.
    """

    name = "sla_alerts"

    def __init__(self, warehouse: Warehouse, orders: DataFrame):
        super().__init__(warehouse)
        self._deadlines = orders.select(
            "order_id", "fulfillment_team", "priority", sla.due_at().alias("due_at")
        )
        resolution_schema = build_schema(resolved_at=TIMESTAMP_NTZ, outcome=TEXT)
        resolution_precedence = asc("resolved_at"), expr(f"outcome <> '{SHIPPED}'")
        self.table = self._keyed_table(
            self.name,
            build_schema(self._deadlines.schema, resolution_schema),
            ["order_id"],
        )
        self._resolutions = self._keyed_table(
            "order_resolutions",
            build_schema(resolution_schema, order_id=TEXT),
            ["order_id"],
            *resolution_precedence,
        )
        self._clock = self._batch_table(
            "alert_clock",
            build_schema(batch=LONG, newest=TIMESTAMP_NTZ),
            compacted=True,
        )

    def publish(self, rows: DataFrame, batch: int) -> None:
        resolved_df, time_bounds = side_by_side(
            self.warehouse.spark,
            lambda: self._record_resolutions(rows, batch),
            lambda: self._advance_clock(rows, batch),
        )
        previous_max_time, current_max_time = map(moment, time_bounds)
        due_at = col("due_at")
        newly_due_df = self._deadlines.filter(
            (due_at >= previous_max_time) & (due_at < current_max_time)
        )
        candidates_df = newly_due_df.union(
            self._deadlines.filter(due_at < previous_max_time).join(
                resolved_df, "order_id", "left_semi"
            )
        )
        outcomes_df = candidates_df.join(
            self._resolutions.read(before=batch + 1, only=candidates_df),
            "order_id",
            "left",
        )
        met_deadline = expr("coalesce(resolved_at <= due_at, false)")
        changes_df = outcomes_df.filter(
            ~met_deadline | (due_at < previous_max_time)
        ).withColumn(DELETED, met_deadline)
        self.table.write(batch, changes_df.fillna(OPEN, "outcome"))

    def read(self) -> DataFrame:
        return self.table.read()

    def _record_resolutions(self, df: DataFrame, batch: int) -> DataFrame:
        resolved_at = F.min("timestamp")
        outcome = when(first_entry(SHIPPED) == resolved_at, SHIPPED).otherwise(
            CANCELLED
        )
        by_order = (
            entries(df)
            .filter(col("stage").isin(SHIPPED, CANCELLED))
            .groupBy("order_id")
        )
        return self._resolutions.write(
            batch,
            by_order.agg(resolved_at.alias("resolved_at"), outcome.alias("outcome")),
        )

    def _advance_clock(self, df: DataFrame, batch: int) -> list[datetime]:
        """Record this micro-batch's maximum event time and return the running maximum before and after it."""
        self._clock.write(
            batch, df.selectExpr(f"{batch}L AS batch", "max(timestamp) AS newest")
        )
        max_times_df = self._clock.read(before=batch + 1).coalesce(1)
        time_bounds = max_times_df.selectExpr(
            f"max(newest) FILTER (WHERE batch < {batch})", "max(newest)"
        ).first()
        return [event_time or datetime.min for event_time in time_bounds]


class SlidingBreachRate(StreamingJob):
    """Computes each team's SLA breach rate for shipments in 24-hour windows that slide every six hours.

    An order is counted once, at its earliest Shipped event. If an earlier event arrives late, the shipment is
    retracted from its old windows and added to the new ones.
    """

    name = "sliding_breach_rate"
    period = "24 hours"
    slide = "6 hours"

    def __init__(self, warehouse: Warehouse, orders: DataFrame):
        super().__init__(warehouse)
        self._deadlines = orders.filter(
            "fulfillment_team IS NOT NULL AND order_date IS NOT NULL"
        ).select(
            "order_id",
            col("fulfillment_team").alias("team"),
            sla.due_at().alias("due_at"),
        )
        shipment_schema = build_schema(
            self._deadlines.schema, shipped_at=TIMESTAMP_NTZ, counted_at=TIMESTAMP_NTZ
        )
        rate_schema = build_schema(
            period_start=TIMESTAMP_NTZ,
            team=TEXT,
            shipments=LONG,
            breached=LONG,
            breach_rate=DOUBLE,
        )
        self._shipments = self._keyed_table(
            "first_shipments", shipment_schema, ["order_id"]
        )
        self.table = self._keyed_table(self.name, rate_schema, ["period_start", "team"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            f"stage = '{SHIPPED}' AND timestamp IS NOT NULL"
        ).select("order_id", "timestamp")

    def publish(self, rows: DataFrame, batch: int) -> None:
        incoming_df = rows.groupBy("order_id").agg(
            F.min("timestamp").alias("shipped_at")
        )
        existing_df = self._shipments.read(before=batch, only=incoming_df).selectExpr(
            "order_id", "shipped_at AS counted_at"
        )
        updates_df = incoming_df.join(existing_df, "order_id", "left").filter(
            "counted_at IS NULL OR shipped_at < counted_at"
        )
        upserted_df = self._shipments.write(
            batch, updates_df.join(self._deadlines, "order_id")
        )

        deltas_df = (
            upserted_df.selectExpr(
                "team",
                "due_at",
                "stack(2, shipped_at, 1L, counted_at, -1L) AS (at, shipments)",
            )
            .withColumn("period_start", window("at", self.period, self.slide)["start"])
            .selectExpr(
                "period_start",
                "team",
                "shipments",
                "if(at > due_at, shipments, 0) AS breached",
            )
        )
        aggregates = {"shipments": F.sum("shipments"), "breached": F.sum("breached")}
        derived_columns = {
            "breach_rate": percent("breached", "shipments"),
            DELETED: expr("shipments = 0"),
        }
        with folded_into(self.table, batch, deltas_df, **aggregates) as totals_df:
            self.table.write(batch, totals_df.withColumns(derived_columns))

    def read(self) -> DataFrame:
        return self.table.read()
