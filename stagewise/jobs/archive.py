"""Move old delivered or cancelled orders to a monthly archive to keep the live log small.

The live log and each archive month are separate partitions. A run publishes the live log and the changed months
atomically, so every row is always in exactly one store. Files of other months are not touched.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from stagewise import schemas
from stagewise.domain import FINAL_STAGES
from stagewise.functions.times import moment, to_year_month
from stagewise.operators.lifecycle import ever_entered
from stagewise.operators.skew import lookup_join
from stagewise.schemas import TEXT, build_schema
from stagewise.sources.parts import PartitionedTable
from stagewise.sources.scratch import stash
from stagewise.sources.tables import create_literal_df
from stagewise.sources.warehouse import Warehouse

STORED_LOG_TABLE = "stored_log"

_DELIVERIES_TABLE = "log_deliveries"
_LIVE_PARTITION = "live"


class LogArchive:
    """The live log and its archive in one warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def add(self, delivery_id: str, logs: DataFrame) -> None:
        """Append rows to the live log, unless ``delivery_id`` has already been ingested."""
        deliveries = create_literal_df(
            self.warehouse.spark, [(delivery_id,)], build_schema(delivery=TEXT)
        )
        if self.warehouse.has(_DELIVERIES_TABLE):
            ingested = self.warehouse.read(_DELIVERIES_TABLE)
            if not ingested.filter(col("delivery") == delivery_id).isEmpty():
                return
            deliveries = ingested.union(deliveries)
        new_rows = logs.select(*schemas.LOGS_SCHEMA.names, lit(_LIVE_PARTITION))
        with self.warehouse.publishing() as staging:
            _get_partitioned_log(staging).compact(
                {
                    _LIVE_PARTITION: _get_partitioned_log(staging)
                    .read()
                    .filter(_in_partitions(_LIVE_PARTITION))
                    .union(new_rows)
                }
            )
            staging.replace(_DELIVERIES_TABLE, deliveries.coalesce(1))

    def run(self, cutoff: datetime) -> None:
        """Move each order to its target partition and compact the partitions that change.

        If an order was delivered or cancelled and its latest row is before ``cutoff``, all its rows are archived in
        that row's month. All other orders go to the live log, so a late-arriving row can also unarchive an order.
        """
        logs = _get_partitioned_log(self.warehouse).read()
        moves = stash(_find_partition_moves(logs, cutoff))
        changed_partitions = [
            partition
            for (partition,) in moves.selectExpr("explode(array(place, home))")
            .distinct()
            .collect()
        ]
        if not changed_partitions:
            return
        # Few orders leave an archive month, so join them separately from the many that leave the live log.
        live_moves = stash(moves.filter(_in_partitions(_LIVE_PARTITION)))
        archive_moves = stash(moves.filter(~_in_partitions(_LIVE_PARTITION)))
        months = [
            partition
            for partition in changed_partitions
            if partition != _LIVE_PARTITION
        ]
        routed_rows = lookup_join(
            logs.filter(_in_partitions(_LIVE_PARTITION)),
            live_moves.drop("place"),
            "order_id",
            "left",
        ).unionByName(
            lookup_join(
                logs.filter(_in_partitions(*months)),
                archive_moves,
                ["order_id", "place"],
            )
        )

        def get_retained_rows(partition: str) -> DataFrame:
            """Return the rows that remain in an archive month. Retained live rows are already in ``routed_rows``."""
            if partition == _LIVE_PARTITION:
                return logs.limit(0)
            outgoing_ids = archive_moves.filter(_in_partitions(partition)).select(
                "order_id"
            )
            return lookup_join(
                logs.filter(_in_partitions(partition)),
                outgoing_ids,
                "order_id",
                "left_anti",
            )

        incoming_rows = routed_rows.filter(
            _in_partitions(*changed_partitions)
        ).withColumn("place", coalesce("home", "place"))
        _get_partitioned_log(self.warehouse).compact(
            {
                partition: get_retained_rows(partition)
                for partition in changed_partitions
            },
            incoming_rows,
        )

    def read(self) -> DataFrame:
        """Return all rows with their ``store`` and ``archive_month``. Filtering on either prunes partitions."""
        return (
            _get_partitioned_log(self.warehouse)
            .read()
            .selectExpr(
                *schemas.LOGS_SCHEMA.names,
                f"if(place = '{_LIVE_PARTITION}', '{_LIVE_PARTITION}', 'archive') AS store",
                f"nullif(place, '{_LIVE_PARTITION}') AS archive_month",
            )
        )


def _get_partitioned_log(warehouse: Warehouse) -> PartitionedTable:
    """Return the log table, partitioned by ``place``: either an archive month or the live log."""
    return PartitionedTable(warehouse, STORED_LOG_TABLE, schemas.LOGS_SCHEMA, "place")


def _in_partitions(*partitions: str) -> Column:
    return col("place").isin(list(partitions))


def _find_partition_moves(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each order's current partitions (``place``) that differ from its target partition (``home``).

    Orders stored entirely in months before the cutoff month are skipped. Partial aggregation reduces the log to
    one row per order and partition before the shuffle.
    """
    grouped = logs.filter("order_id IS NOT NULL").groupBy("order_id", "place")
    aggregated = grouped.agg(
        ever_entered(*FINAL_STAGES).alias("ended"), F.max("timestamp").alias("latest")
    )
    order_window = Window.partitionBy("order_id")
    ended = F.max("ended").over(order_window)
    latest = F.max("latest").over(order_window)
    target_partition = when(
        (ended == 1) & (latest < moment(cutoff)), to_year_month(latest)
    ).otherwise(_LIVE_PARTITION)
    is_candidate = bool_or(
        _in_partitions(_LIVE_PARTITION) | (col("place") >= f"{cutoff:%Y-%m}")
    ).over(order_window)
    assignments = aggregated.select(
        "order_id",
        "place",
        target_partition.alias("home"),
        is_candidate.alias("is_unsettled"),
    )
    return assignments.filter("is_unsettled AND place <> home").drop("is_unsettled")
