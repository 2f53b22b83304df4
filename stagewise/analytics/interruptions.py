"""Cost of cancellations and backorder holds, by the stage in which they occur."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)

from stagewise.domain import BACKORDERED, CANCELLED, KNOWN_STAGES, ROUTE
from stagewise.functions.columns import finite_or_null, ordinal_sort_key
from stagewise.functions.times import exact_hours
from stagewise.operators.lifecycle import ever_entered, first_entry
from stagewise.operators.ordering import Lead, in_order

# Matches a warehouse hold note. Group 1 captures the hours waited and group 2 the reason.
HOLD_NOTE_PATTERN = r"(?s)\AWaited ([0-9]+(?:\.[0-9]+)?) hrs: (.*)\z"


def cancellation_loss(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Aggregate cancelled orders and their value by category and furthest stage reached at cancellation."""
    cancelled_at = first_entry(CANCELLED)
    reached_stages = [
        when(first_entry(stage) <= cancelled_at, stage) for stage in reversed(ROUTE)
    ]
    cancellations = (
        logs.groupBy("order_id")
        .agg(
            ever_entered(CANCELLED).alias("was_cancelled"),
            ever_entered(BACKORDERED).alias("was_backordered"),
            cancelled_at.alias("cancelled_at"),
            coalesce(*reached_stages, lit("Unknown")).alias("last_stage"),
        )
        .filter("was_cancelled = 1")
    )
    return (
        orders.join(cancellations, "order_id")
        .groupBy("last_stage", "product_category")
        .agg(
            count("*").alias("orders"),
            F.sum("was_backordered").alias("backordered_orders"),
            zeroifnull(F.sum(finite_or_null("order_value_usd"))).alias("value_usd"),
            avg(exact_hours("order_date", "cancelled_at")).alias("avg_hours_to_cancel"),
        )
    )


def hold_attribution(logs: DataFrame) -> DataFrame:
    """Aggregate backorder holds by held stage and reason, with both measured wait times and those stated in the notes.

    A hold is logged when the wait ends, so the wait starts at the order's last row with a strictly earlier timestamp.
    """
    valid_logs = logs.filter("order_id IS NOT NULL AND timestamp IS NOT NULL")
    hold_notes = (
        valid_logs.filter(f"stage = '{BACKORDERED}'")
        .groupBy("order_id", "timestamp")
        .agg(F.min("notes").alias("note"))
    )
    # Each hold adds a marker that sorts first among rows with its timestamp. The row before the marker starts the wait.
    logs_with_markers = valid_logs.select(
        "order_id",
        expr("timestamp AS since"),
        expr(
            f"explode(if(stage = '{BACKORDERED}', array(false, true), array(true))) AS is_row"
        ),
        ordinal_sort_key("stage", KNOWN_STAGES).alias("stage_order"),
        expr("stage AS held_stage"),
    )
    sort_cols = ["since", "is_row", "stage_order", "held_stage"]
    with_next_row = in_order(
        logs_with_markers,
        ["order_id"],
        sort_cols,
        next_is_row=Lead("is_row"),
        timestamp=Lead("since"),
    )
    holds = with_next_row.filter("is_row AND NOT next_is_row").join(
        hold_notes, ["order_id", "timestamp"]
    )
    reason = when(
        col("note").rlike(HOLD_NOTE_PATTERN),
        regexp_extract("note", HOLD_NOTE_PATTERN, 2),
    )
    return holds.groupBy("held_stage", reason.alias("reason")).agg(
        count("*").alias("holds"),
        avg(exact_hours("since", "timestamp")).alias("avg_wait_hours"),
        avg(regexp_extract("note", HOLD_NOTE_PATTERN, 1).try_cast("double")).alias(
            "avg_stated_hours"
        ),
    )
