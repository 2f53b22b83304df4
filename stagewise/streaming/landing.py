"""Exactly-once ingestion of the log stream, routing incomplete and late rows to separate tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from stagewise import schemas
from stagewise.functions.times import add_hours, to_calendar_day, exact_hours
from stagewise.operators.lifecycle import entries
from stagewise.operators.skew import lookup_join
from stagewise.schemas import DATE, INT, TEXT, TIMESTAMP_NTZ, build_schema
from stagewise.sources import files
from stagewise.sources.parallel import side_by_side
from stagewise.sources.tables import create_literal_df
from stagewise.sources.warehouse import Warehouse
from stagewise.streaming.live import StreamingJob

_LANDING_SCHEMA = build_schema(schemas.LOG_ENTRIES_SCHEMA, event_date=DATE)


class LogLandingSink(StreamingJob):
    """Deduplicates events by order, stage and timestamp into a landing table partitioned by ``event_date``.

    Duplicates can arrive arbitrarily late, so stateful deduplication would have to hold the entire log.
    Instead, each micro-batch is anti-joined against the date partitions it touches and only new rows are
    appended, which also makes retries idempotent.
    """

    name = "log_by_day"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.path = warehouse.path(self.name)
        self.quarantine = self._batch_table(
            "incomplete_log_rows", build_schema(schemas.LOGS_SCHEMA, reason=TEXT)
        )

    def publish(self, rows: DataFrame, batch: int) -> None:
        reason = coalesce(
            *(
                when(isnull(name), f"missing_{name}")
                for name in schemas.LOG_ENTRIES_SCHEMA.names
            )
        )
        incomplete_df = rows.withColumn("reason", reason).filter("reason IS NOT NULL")
        side_by_side(
            self.warehouse.spark,
            lambda: self.quarantine.write(batch, incomplete_df),
            lambda: self._land(rows),
        )

    def read(self) -> DataFrame:
        return self._load(files.glob_paths(self.warehouse.spark, self.path))

    def _land(self, df: DataFrame) -> None:
        incoming_df = entries(df).select(
            *schemas.LOG_ENTRIES_SCHEMA.names,
            to_calendar_day("timestamp").alias("event_date"),
        )
        event_dates = [
            str(row.event_date)
            for row in incoming_df.select("event_date").distinct().collect()
        ]
        new_df = incoming_df.distinct().join(
            self._landed(event_dates), _LANDING_SCHEMA.names, "left_anti"
        )
        files.append_partitions(new_df, self.path, "event_date")

    def _landed(self, event_dates: list[str]) -> DataFrame:
        """Read the given date partitions without listing files in any other partition."""
        return self._load(
            files.glob_paths(
                self.warehouse.spark,
                f"{self.path}/event_date={{{','.join(event_dates)}}}",
            )
        )

    def _load(self, paths: list[str]) -> DataFrame:
        spark = self.warehouse.spark
        if not paths:
            return create_literal_df(spark, [], _LANDING_SCHEMA)
        return (
            spark.read.schema(_LANDING_SCHEMA)
            .option("basePath", self.path)
            .parquet(*paths)
        )


class LateRowRouter(StreamingJob):
    """Splits update batches into on-time rows for live metrics and rows to backfill.

    An update batch's cutoff is ``grace_hours`` before the maximum event time of all earlier update batches.
    Rows with an earlier or null timestamp go to the backfill table, whereas a watermark would drop late data.
    Update batches must arrive in ascending ``batch_no`` or the job fails; micro-batch boundaries do not matter.
    """

    name = "late_row_routing"

    def __init__(self, warehouse: Warehouse, grace_hours: int = 24):
        super().__init__(warehouse)
        self.grace_hours = grace_hours
        routed_schema = build_schema(
            schemas.LOG_UPDATES_SCHEMA, cutoff=TIMESTAMP_NTZ, timing=TEXT
        )
        self.accepted = self._batch_table("accepted_log_rows", routed_schema)
        self.backfill = self._batch_table("backfill_log_rows", routed_schema)
        self._newest = self._batch_table(
            "delivery_clocks",
            build_schema(batch_no=INT, newest=TIMESTAMP_NTZ),
            compacted=True,
        )

    def publish(self, rows: DataFrame, batch: int) -> None:
        max_times_df = self._newest.write(
            batch, rows.groupBy("batch_no").agg(F.max("timestamp").alias("newest"))
        )
        latest_batch_no = (
            self._newest.read(before=batch).agg(F.max("batch_no")).scalar()
        )
        if out_of_order := max_times_df.filter(
            col("batch_no") < latest_batch_no
        ).first():
            raise ValueError(
                f"Rows of delivery {out_of_order.batch_no} arrived after a later delivery was routed."
            )
        timing_sql = "CASE WHEN timestamp IS NULL THEN 'untimed' WHEN timestamp < cutoff THEN 'late' ELSE 'accepted' END"
        routed_df = lookup_join(rows, self._cutoffs(batch), "batch_no").withColumn(
            "timing", expr(timing_sql)
        )
        side_by_side(
            self.warehouse.spark,
            lambda: self.accepted.write(batch, routed_df.filter("timing = 'accepted'")),
            lambda: self.backfill.write(
                batch, routed_df.filter("timing <> 'accepted'")
            ),
        )

    def read(self) -> DataFrame:
        """Return lateness metrics for each update batch."""
        routed_df = self.accepted.read().unionByName(self.backfill.read())
        return routed_df.groupBy("batch_no", "cutoff").agg(
            expr("count_if(timing = 'accepted') AS accepted_rows"),
            expr("count_if(timing = 'late') AS late_rows"),
            expr("count_if(timing = 'untimed') AS untimed_rows"),
            expr("count(DISTINCT if(timing = 'late', order_id, NULL)) AS late_orders"),
            F.max(exact_hours("timestamp", "received_at")).alias("max_delay_hours"),
        )

    def _cutoffs(self, batch: int) -> DataFrame:
        """Compute the cutoff of each update batch so far. With one batch per day, a single task can sort them."""
        preceding_window = Window.orderBy("batch_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        history_df = self._newest.read(before=batch + 1).coalesce(1)
        max_times_df = history_df.groupBy("batch_no").agg(
            F.max("newest").alias("newest")
        )
        return max_times_df.select(
            "batch_no",
            add_hours(F.max("newest").over(preceding_window), -self.grace_hours).alias(
                "cutoff"
            ),
        )
