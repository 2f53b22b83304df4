"""Versioned releases of the fact table, so that previously reported figures can be reproduced.

Release 0 is the initial snapshot, and each update batch produces the next release. A release stores only the rows
changed since the previous one, becomes visible only once fully written, and is immutable.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    zeroifnull,
)

from stagewise import schemas
from stagewise.domain import ON_TIME
from stagewise.functions.rounding import mean_hours, percent, to_hundredths
from stagewise.functions.times import to_year_month
from stagewise.jobs.backfill import UNKNOWN_MONTH
from stagewise.jobs.incremental import update_fact
from stagewise.schemas import INT, build_schema
from stagewise.sources.batches import DELETED, WRITTEN_IN_BATCH, KeyedTable
from stagewise.sources.tables import create_literal_df
from stagewise.sources.warehouse import Warehouse

_RESTORED_TABLE = "fact_release_restored"


class FactReleases:
    """Publishes, reads and restores the fact table releases in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._table = KeyedTable(
            warehouse.spark,
            warehouse.path("fact_releases"),
            schemas.FACT_SCHEMA,
            ["order_id"],
        )

    def publish(
        self,
        orders: DataFrame,
        logs: DataFrame,
        order_updates: DataFrame,
        log_updates: DataFrame,
    ) -> None:
        """Publish a release for each unpublished batch. Call again to resume after an interruption."""
        update_fact(self._table, orders, logs, order_updates, log_updates)

    def batches(self) -> list[int | None]:
        """Return the ``batch_no`` of each release, indexed by release number."""
        return [None, *self._table.batches()] if self._table.is_seeded() else []

    def current(self) -> int:
        """Return the current release number: the latest, unless another was restored after it was published."""
        latest = len(self.batches()) - 1
        restored = (
            self.warehouse.read(_RESTORED_TABLE).first()
            if self.warehouse.has(_RESTORED_TABLE)
            else None
        )
        return (
            restored.release_no
            if restored and restored.in_place_of == latest
            else latest
        )

    def restore(self, release_no: int) -> None:
        """Roll back to an earlier release until the next one is published. No fact data is rewritten."""
        pointer_rows = [(self._existing(release_no), len(self.batches()) - 1)]
        schema = build_schema(release_no=INT, in_place_of=INT)
        self.warehouse.replace(
            _RESTORED_TABLE,
            create_literal_df(self.warehouse.spark, pointer_rows, schema),
        )

    def read(self, release_no: int | None = None) -> DataFrame:
        """Read the fact table as of a release, defaulting to the current one."""
        target_release = self._existing(
            self.current() if release_no is None else release_no
        )
        batches = self.batches()
        return self._table.read(
            before=(
                batches[target_release + 1]
                if target_release + 1 < len(batches)
                else None
            )
        )

    def monthly_kpis(self) -> DataFrame:
        """Compute KPIs per release and order month, with counts of new orders and orders whose SLA outcome changed."""
        batches = self.batches()
        sum_columns = ("orders", "on_time", "backordered", "cycle", "delivered")
        per_release = (
            self._totals_by_validity(batches)
            .withColumn(
                "release_no", expr("explode(sequence(first_release, last_release))")
            )
            .groupBy("release_no", "order_month")
            .agg(
                *(F.sum(name).alias(name) for name in sum_columns),
                *(
                    expr(f"sum(if(release_no = first_release, {name}, 0)) AS {name}")
                    for name in ("new", "restated")
                ),
            )
        )
        return per_release.select(
            "release_no",
            "order_month",
            lit(batches).cast("array<int>")[col("release_no")].alias("batch_no"),
            "orders",
            percent("on_time", "orders").alias("on_time_rate"),
            percent("backordered", "orders").alias("backorder_rate"),
            mean_hours("cycle", "delivered").alias("avg_cycle_time_hrs"),
            col("new").alias("new_orders"),
            col("restated").alias("restated_orders"),
        )

    def _totals_by_validity(self, batches: list[int | None]) -> DataFrame:
        """Aggregate row versions by month and release validity range, so that each version is read only once."""
        version_window = Window.partitionBy("order_id").orderBy("first_release")
        first_release = zeroifnull(
            array_position(lit(batches[1:]).cast("array<long>"), col(WRITTEN_IN_BATCH))
        ).cast("int")
        cycle_time = to_hundredths("time_to_deliver_hours")
        return (
            self._table.versions()
            .withColumn("first_release", first_release)
            .withColumn(
                "last_release",
                lead("first_release", default=len(batches)).over(version_window) - 1,
            )
            .withColumn("earlier_verdict", lag("sla_stage").over(version_window))
            .filter(f"NOT {DELETED}")
            .withColumn(
                "order_month", coalesce(to_year_month("order_date"), lit(UNKNOWN_MONTH))
            )
            .groupBy("first_release", "last_release", "order_month")
            .agg(
                expr("count(*) AS orders"),
                expr(f"count_if(sla_stage = '{ON_TIME}') AS on_time"),
                expr("sum(was_backordered) AS backordered"),
                F.sum(cycle_time).alias("cycle"),
                count(cycle_time).alias("delivered"),
                expr("count_if(first_release > 0 AND earlier_verdict IS NULL) AS new"),
                expr("count_if(earlier_verdict <> sla_stage) AS restated"),
            )
        )

    def _existing(self, release_no: int) -> int:
        if not 0 <= release_no < len(self.batches()):
            raise LookupError(f"Release {release_no} has not been published.")
        return release_no
