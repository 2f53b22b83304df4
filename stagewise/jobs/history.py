"""Order history as a slowly changing dimension (SCD Type 2): each order version with its validity period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stagewise import schemas
from stagewise.analytics.changes import DELETE
from stagewise.operators.ordering import PreviousNonNull, Lead, RunningSum, in_order
from stagewise.operators.skew import lookup_join
from stagewise.schemas import LONG, TEXT, TIMESTAMP_NTZ, select_fields, build_schema
from stagewise.sources.batches import DELETED, KeyedTable
from stagewise.sources.scratch import stash
from stagewise.sources.tables import list_batch_numbers
from stagewise.sources.warehouse import Warehouse

_TRACKED_COLUMNS = schemas.ORDERS_SCHEMA.names[1:]
_KEY_COLUMNS = ["order_id", "version_no"]
_HISTORY_SCHEMA = build_schema(
    build_schema(order_id=TEXT, version_no=LONG),
    select_fields(schemas.ORDERS_SCHEMA, *_TRACKED_COLUMNS),
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    change_id=LONG,
)


def history_table(warehouse: Warehouse) -> KeyedTable:
    """Return the history table. ``valid_from`` is null for initial snapshot rows, ``valid_to`` for current rows."""
    return KeyedTable(
        warehouse.spark, warehouse.path("order_history"), _HISTORY_SCHEMA, _KEY_COLUMNS
    )


def maintain_history(
    warehouse: Warehouse, orders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply pending batches to the history table and return it. Safe to rerun after an interruption.

    ``updates`` must contain every batch since the ``orders`` snapshot, because a no-op change can start a new
    version once an older change arrives late. Each batch writes only the versions that it inserts, updates or
    deletes.
    """
    table = history_table(warehouse)
    if not table.is_seeded():
        null_scd_columns = {
            name: lit(None).cast(_HISTORY_SCHEMA[name].dataType)
            for name in _HISTORY_SCHEMA.names[-3:]
        }
        table.seed(orders.withColumns({"version_no": expr("1L"), **null_scd_columns}))
    if pending := table.pending(list_batch_numbers(updates), ascending=True):
        affected_orders = stash(
            updates.filter(col("batch_no").isin(pending))
            .select("order_id", "batch_no")
            .distinct()
        )
        new_versions = stash(
            _versions(_build_order_states(orders, updates, affected_orders))
        )
        for batch in pending:
            old_versions = table.read(
                before=batch, only=affected_orders.filter(f"batch_no = {batch}")
            )
            table.write(
                batch,
                _diff_history(
                    old_versions, new_versions.filter(f"as_of_batch = {batch}")
                ),
            )
        table.compact_if_due()
    return table.read()


def _build_order_states(
    orders: DataFrame, updates: DataFrame, affected_orders: DataFrame
) -> DataFrame:
    """Return each order's ``state`` at every change timestamp, as of each batch that affects it; null if deleted."""
    changes = updates.unionByName(orders, allowMissingColumns=True)
    batches_by_order = affected_orders.groupBy("order_id").agg(
        collect_set("batch_no").alias("touched_in")
    )
    state = when(~equal_null("op", lit(DELETE)), struct(*_TRACKED_COLUMNS)).alias(
        "state"
    )
    return stash(
        lookup_join(changes, batches_by_order, "order_id")
        .withColumn("as_of_batch", explode("touched_in"))
        .filter("batch_no IS NULL OR batch_no <= as_of_batch")
        .groupBy("order_id", "as_of_batch", col("changed_at").alias("valid_from"))
        .agg(F.max(struct("change_id", state)).alias("winner"))
        .select("order_id", "as_of_batch", "valid_from", "winner.*")
    )


def _versions(states: DataFrame) -> DataFrame:
    """Collapse consecutive identical states into numbered versions with validity periods.

    Wrapping the state in a struct distinguishes a deleted order from one with no previous state.
    """
    partition_cols = ["order_id", "as_of_batch"]
    sort_cols = ["valid_from"]
    with_previous = in_order(
        states, partition_cols, sort_cols, before=PreviousNonNull(struct("state"))
    )
    transitions = stash(
        with_previous.filter("NOT state <=> before.state").select(*states.columns)
    )
    exists_flag = isnotnull("state").cast("long")
    numbered = in_order(
        transitions,
        partition_cols,
        sort_cols,
        valid_to=Lead("valid_from"),
        version_no=RunningSum(exists_flag),
    )
    return (
        numbered.filter("state IS NOT NULL")
        .select("*", "state.*")
        .select("as_of_batch", *_HISTORY_SCHEMA.names)
    )


def _diff_history(old_versions: DataFrame, new_versions: DataFrame) -> DataFrame:
    payload = struct(
        *(name for name in _HISTORY_SCHEMA.names if name not in _KEY_COLUMNS)
    )
    joined = old_versions.select(*_KEY_COLUMNS, payload.alias("old")).join(
        new_versions.select(*_KEY_COLUMNS, payload.alias("new")), _KEY_COLUMNS, "full"
    )
    return joined.filter("NOT old <=> new").select(
        *_KEY_COLUMNS, "new.*", isnull("new").alias(DELETED)
    )
