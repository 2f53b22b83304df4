"""Incremental ingestion of daily batches of order changes and late-arriving log rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stagewise.analytics import changes
from stagewise.jobs import backfill, incremental
from stagewise.jobs.archive import LogArchive
from stagewise.jobs.history import maintain_history
from stagewise.jobs.releases import FactReleases
from stagewise.operators.fact import order_fact
from stagewise.sources.tables import (
    read_logs_with_updates,
    read_orders_and_logs,
    read_table,
    read_tables,
)
from stagewise.sources.warehouse import Warehouse


def merge_order_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge batches of inserts, updates and deletes into the stored order table."""
    inputs = read_tables(spark, data_dir, "raw_orders", "order_updates")
    return incremental.merge_order_updates(Warehouse.at(spark, out_dir), *inputs)


def append_log_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append incoming rows to the stored log, skipping duplicates."""
    inputs = read_tables(spark, data_dir, "raw_logs", "log_updates")
    return incremental.append_log_updates(Warehouse.at(spark, out_dir), *inputs)


def fact_incremental_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each batch into the stored fact table without a full rebuild."""
    inputs = read_tables(
        spark, data_dir, "raw_orders", "raw_logs", "order_updates", "log_updates"
    )
    return incremental.maintain_fact(Warehouse.at(spark, out_dir), *inputs)


def fact_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a versioned release of the fact table after each batch and return monthly KPIs as of each release."""
    releases = FactReleases(Warehouse.at(spark, out_dir))
    releases.publish(
        *read_tables(
            spark, data_dir, "raw_orders", "raw_logs", "order_updates", "log_updates"
        )
    )
    return releases.monthly_kpis()


def order_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 order history, correcting validity periods for late-arriving changes."""
    return maintain_history(
        Warehouse.at(spark, out_dir),
        *read_tables(spark, data_dir, "raw_orders", "order_updates")
    )


def log_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2024, 6, 1),
) -> DataFrame:
    """Archive the logs of orders closed before ``cutoff``, then ingest late-arriving rows and archive again."""
    archive = LogArchive(Warehouse.at(spark, out_dir))
    for table in ("raw_logs", "log_updates"):
        archive.add(table, read_table(spark, data_dir, table))
        archive.run(cutoff)
    return archive.read()


def fact_month_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[str] = ("2024-03", "2024-06"),
) -> DataFrame:
    """Write the fact table partitioned by order month, then backfill ``months`` to include late-arriving log rows."""
    warehouse = Warehouse.at(spark, out_dir)
    orders, logs = read_orders_and_logs(spark, data_dir)
    backfill.write_by_month(warehouse, order_fact(orders, logs))
    backfill.rebuild_months(
        warehouse, orders, read_logs_with_updates(spark, data_dir), months
    )
    return backfill.read_by_month(warehouse)


def fact_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows added, removed or changed by the updates, to explain restated SLA statuses."""
    inputs = read_tables(
        spark, data_dir, "raw_orders", "raw_logs", "order_updates", "log_updates"
    )
    return changes.preview_refresh_diff(*inputs)


def team_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming log row to its order's team and priority as of the event time."""
    return changes.join_team_as_of_event(
        *read_tables(spark, data_dir, "raw_orders", "order_updates", "log_updates")
    )
