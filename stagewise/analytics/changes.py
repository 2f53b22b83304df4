"""Effects of order change data (CDC) and late-arriving log rows on the orders and fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stagewise import schemas
from stagewise.operators.asof import as_of_join
from stagewise.operators.fact import order_fact
from stagewise.operators.lifecycle import get_case_history
from stagewise.sources.scratch import stash

DELETE = "delete"


def get_latest_changes(order_updates: DataFrame) -> DataFrame:
    """Return the latest change for each order by ``changed_at``, breaking ties by the highest ``change_id``."""
    payload_cols = order_updates.drop("order_id", "changed_at", "change_id").columns
    latest_change = F.max(struct("changed_at", "change_id", *payload_cols)).alias(
        "winner"
    )
    return (
        order_updates.groupBy("order_id")
        .agg(latest_change)
        .select("order_id", "winner.*")
    )


def apply_changes(orders: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Apply the latest change to each order, as either a delete or a full-row upsert."""
    latest_changes = get_latest_changes(order_updates)
    upserts = latest_changes.filter(col("op") != DELETE).select(*orders.columns)
    return orders.join(latest_changes, "order_id", "left_anti").unionByName(upserts)


def diff_fact_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the orders added, removed or changed between two fact tables, with the columns that changed."""
    compare_cols = sorted(old.drop("order_id").columns)
    joined = old.select("order_id", struct(*compare_cols).alias("old")).join(
        new.select("order_id", struct(*compare_cols).alias("new")), "order_id", "full"
    )
    changed_cols_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in compare_cols
    )
    return joined.filter("NOT old <=> new").selectExpr(
        "order_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"if(change = 'changed', array_compact(array({changed_cols_sql})), array()) AS changed_columns",
        "old.sla_stage AS old_sla_stage",
        "new.sla_stage AS new_sla_stage",
    )


def preview_refresh_diff(
    orders: DataFrame, logs: DataFrame, order_updates: DataFrame, log_updates: DataFrame
) -> DataFrame:
    """Preview how applying the updates would change the fact table. Only affected orders are recomputed."""
    affected_ids = stash(
        order_updates.select("order_id")
        .union(log_updates.select("order_id"))
        .distinct()
    )
    orders = orders.join(affected_ids, "order_id", "left_semi")
    history = get_case_history(logs, affected_ids)
    updated_history = history.unionByName(log_updates.select(*history.columns))
    return diff_fact_tables(
        order_fact(orders, history),
        order_fact(apply_changes(orders, order_updates), updated_history),
    )


def join_team_as_of_event(
    orders: DataFrame, order_updates: DataFrame, log_updates: DataFrame
) -> DataFrame:
    """Enrich each new log row with its order's team and priority as of the event time.

    ``basis`` gives the source of those values: an ``update`` or the ``original`` row. Both values are null when
    ``basis`` is ``deleted`` or ``unknown``.
    """
    assignment_cols = ["order_id", "fulfillment_team", "priority"]
    changes = order_updates.selectExpr(
        *assignment_cols, "changed_at AS timestamp", "change_id", "op"
    )
    versions = changes.unionByName(
        orders.select(*assignment_cols), allowMissingColumns=True
    )
    events = log_updates.select("message_id", *schemas.LOG_ENTRIES_SCHEMA.names)
    return as_of_join(
        events, versions, "order_id", "timestamp", ["change_id"]
    ).selectExpr(
        *events.columns,
        f"""CASE WHEN version IS NULL THEN 'unknown'
                 WHEN version.change_id IS NULL THEN 'original'
                 WHEN version.op = '{DELETE}' THEN 'deleted'
                 ELSE 'update' END AS basis""",
        "version.change_id",
        "if(basis = 'deleted', NULL, version.fulfillment_team) AS fulfillment_team",
        "if(basis = 'deleted', NULL, version.priority) AS priority",
    )
