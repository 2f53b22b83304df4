"""Incrementally update the order, log and fact tables from daily batches.

Each job performs an initial load on the first call and then applies pending batches in ascending order.
Rerunning after an interruption, or with new batches, resumes where the job left off.
A batch must be complete when it first appears. The large tables are read once per call, regardless of how many
batches are pending. Upserted tables are compacted once their batches grow too large or too numerous.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    equal_null,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from stagewise import schemas
from stagewise.analytics.changes import DELETE, get_latest_changes
from stagewise.operators.fact import build_fact_from_timeline, order_fact
from stagewise.operators.growing_log import IncrementalLog, per_batch
from stagewise.operators.skew import lookup_join
from stagewise.schemas import INT, LONG, TIMESTAMP_NTZ, build_schema
from stagewise.sources.batches import DELETED, BatchTable, KeyedTable
from stagewise.sources.parallel import side_by_side
from stagewise.sources.scratch import stash, materialize_partitioned
from stagewise.sources.tables import list_batch_numbers
from stagewise.sources.warehouse import Warehouse


def order_table(warehouse: Warehouse) -> KeyedTable:
    """Return the current orders table. The latest change takes precedence, regardless of its batch."""
    schema = build_schema(
        schemas.ORDERS_SCHEMA, last_change_id=LONG, changed_at=TIMESTAMP_NTZ
    )
    newest_first = [desc("changed_at"), desc("last_change_id")]
    return KeyedTable(
        warehouse.spark,
        warehouse.path("current_orders"),
        schema,
        ["order_id"],
        newest_first,
    )


def distinct_log_table(warehouse: Warehouse) -> BatchTable:
    """Return the deduplicated log table. ``first_batch`` is a row's earliest batch, or 0 for the initial load."""
    return BatchTable(
        warehouse.spark,
        warehouse.path("distinct_logs"),
        build_schema(schemas.LOGS_SCHEMA, first_batch=INT),
    )


def fact_table(warehouse: Warehouse) -> KeyedTable:
    """Return the incrementally maintained fact table."""
    return KeyedTable(
        warehouse.spark,
        warehouse.path("current_fact"),
        schemas.FACT_SCHEMA,
        ["order_id"],
    )


def merge_order_updates(
    warehouse: Warehouse, orders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored order table and return it."""
    table = order_table(warehouse)
    if not table.is_seeded():
        table.seed(
            orders.selectExpr(
                "*",
                "bigint(NULL) AS last_change_id",
                "NULL::timestamp_ntz AS changed_at",
            )
        )
    for batch in table.pending(list_batch_numbers(updates)):
        latest_changes = get_latest_changes(updates.filter(f"batch_no = {batch}"))
        table.write(
            batch,
            latest_changes.selectExpr(
                "*", "change_id AS last_change_id", f"op = '{DELETE}' AS {DELETED}"
            ),
        )
    table.compact_if_due()
    return table.read().drop("changed_at")


def append_log_updates(
    warehouse: Warehouse, logs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Append new rows to the stored log, deduplicating with null-safe equality, and return it."""
    columns = schemas.LOGS_SCHEMA.names
    table = distinct_log_table(warehouse)
    if not table.is_seeded():
        table.seed(logs.select(*columns).distinct().withColumn("first_batch", lit(0)))
    if pending := table.pending(list_batch_numbers(updates)):
        incoming_rows = updates.filter(col("batch_no").isin(pending))
        # Prefilter the stored log by row hash, so full rows are compared only for candidate duplicates.
        fingerprint = xxhash64(*columns).alias("fingerprint")
        stored = table.read().select(fingerprint, struct(*columns).alias("held"))
        candidates = stored.join(
            incoming_rows.select(fingerprint).distinct(), "fingerprint", "left_semi"
        )
        first_seen = incoming_rows.groupBy(*columns).agg(
            F.min("batch_no").alias("first_batch")
        )
        new_rows = stash(
            first_seen.join(
                candidates,
                [equal_null(name, f"held.{name}") for name in columns],
                "left_anti",
            )
        )
        for batch in pending:
            table.write(batch, new_rows.filter(f"first_batch = {batch}"))
    return table.read()


def maintain_fact(
    warehouse: Warehouse,
    orders: DataFrame,
    logs: DataFrame,
    order_updates: DataFrame,
    log_updates: DataFrame,
) -> DataFrame:
    """Update and return the fact table, recomputing only the orders affected by each batch.

    The update tables must contain every batch since the ``orders`` and ``logs`` snapshots. Affected orders that
    have been deleted or cancelled are removed from the fact table.
    """
    fact = fact_table(warehouse)
    update_fact(fact, orders, logs, order_updates, log_updates)
    fact.compact_if_due()
    return fact.read()


def update_fact(
    fact: KeyedTable,
    orders: DataFrame,
    logs: DataFrame,
    order_updates: DataFrame,
    log_updates: DataFrame,
) -> None:
    """Seed ``fact`` if needed and apply its pending batches.

    Changes for all pending batches are computed together, then written one batch at a time.
    """
    if not fact.is_seeded():
        fact.seed(order_fact(orders, logs))
    if pending := fact.pending(
        list_batch_numbers(order_updates, log_updates), ascending=True
    ):
        versions = order_updates.unionByName(
            orders.withColumn("op", lit("original")), allowMissingColumns=True
        )
        history = log_updates.unionByName(logs, allowMissingColumns=True).select(
            "batch_no", *schemas.LOG_ENTRIES_SCHEMA.names
        )
        affected_orders = _find_affected_orders(pending, versions, history)
        current_orders, history = _get_affected_order_rows(
            affected_orders, versions, history
        )
        log = IncrementalLog(
            history.withColumn(
                "batch_no", expr(f"if(batch_no >= {pending[0]}, batch_no, NULL)")
            )
        )
        keyed_changes = _compute_fact_changes(
            current_orders, log.timeline_after(affected_orders)
        )
        changes = materialize_partitioned(
            keyed_changes.select("order_id.*", *keyed_changes.drop("order_id").columns),
            "batch",
        )
        for batch in pending:
            fact.write(batch, changes.filter(f"batch = {batch}"))


def _find_affected_orders(
    batches: list[int], versions: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the orders affected by ``batches``, with each order's batch numbers in ``touched_in``."""
    return stash(
        versions.select("order_id", "batch_no")
        .union(history.select("order_id", "batch_no"))
        .filter(col("batch_no").isin(batches))
        .groupBy("order_id")
        .agg(collect_set("batch_no").alias("touched_in"))
    )


def _get_affected_order_rows(
    affected_orders: DataFrame, versions: DataFrame, history: DataFrame
) -> list[DataFrame]:
    """Return the affected orders' latest versions as of each batch (see :func:`per_batch`) and their log rows."""
    return side_by_side(
        affected_orders.sparkSession,
        lambda: stash(
            _get_latest_versions(lookup_join(versions, affected_orders, "order_id"))
        ),
        lambda: stash(
            lookup_join(history, affected_orders.select("order_id"), "order_id")
        ),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each order's latest version as of each batch.

    Only the latest change in a batch is replicated to later batches, however often the order changes.
    """
    latest_changes = get_latest_changes(
        versions.withColumn("order_id", struct("batch_no", "order_id"))
    )
    return get_latest_changes(
        per_batch(
            latest_changes.withColumn("order_id", col("order_id.order_id")),
            since="batch_no",
        )
    )


def _compute_fact_changes(current_orders: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the recomputed fact row for each order in ``current_orders``, or a tombstone if it has none."""
    rebuilt = build_fact_from_timeline(
        current_orders.filter(f"op <> '{DELETE}'"), timeline
    )
    return (
        current_orders.select("order_id")
        .join(rebuilt, "order_id", "left")
        .withColumn(DELETED, isnull("sla_stage"))
    )
