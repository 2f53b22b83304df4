"""Work-in-progress metrics: end-of-day backlog per stage and queue depth at order time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, expr

from stagewise.domain import CANCELLED, CRITICAL, OPEN_STAGES, SHIPPED
from stagewise.functions.times import to_calendar_day, exact_hours, next_midnight
from stagewise.operators.lifecycle import (
    entries,
    first_entry,
    max_event_time,
    build_steps,
)
from stagewise.operators.ordering import RunningSum, in_order
from stagewise.sources.scratch import stash


def daily_backlog(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the open order count and longest wait per team and stage at the end of each day.

    Only stage intervals that cross midnight are counted, so an order contributes at most one per day.
    Intervals with the same date range are pre-aggregated before being exploded to one row per day.
    """
    overnight_steps = build_steps(entries(logs)).filter(
        col("from_stage").isin(*OPEN_STAGES)
        & expr("NOT date(exited_at) <=> date(entered_at)")
    )
    order_teams = orders.filter("fulfillment_team IS NOT NULL").selectExpr(
        "order_id", "fulfillment_team AS team"
    )
    date_ranges = (
        overnight_steps.join(order_teams, "order_id")
        .groupBy(
            "team",
            col("from_stage").alias("stage"),
            to_calendar_day("entered_at").alias("first_day"),
            to_calendar_day("exited_at").alias("exit_day"),
        )
        .agg(count("*").alias("orders"), F.min("entered_at").alias("since"))
        .withColumn(
            "last_day",
            coalesce(date_sub("exit_day", 1), to_calendar_day(max_event_time(logs))),
        )
    )
    return (
        date_ranges.selectExpr(
            "*", "explode(sequence(0, datediff(last_day, first_day))) AS night"
        )
        .groupBy(expr("date_add(first_day, night) AS date"), "team", "stage")
        .agg(F.sum("orders").alias("orders"), F.min("since").alias("since"))
        .withColumn("oldest_hours", exact_hours("since", next_midnight("date")))
        .drop("since")
    )


def queue_depth_at_order_time(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Count the team's unshipped orders, total and Critical, at the time each order was placed.

    Queue depth is a running sum over the team's arrivals and departures, which avoids a self-join.
    """
    departures = (
        logs.filter(col("stage").isin(SHIPPED, CANCELLED))
        .groupBy("order_id")
        .agg(first_entry(SHIPPED, CANCELLED).alias("left_at"))
    )
    queue_intervals = stash(
        orders.filter("fulfillment_team IS NOT NULL AND order_date IS NOT NULL")
        .selectExpr(
            "order_id",
            "fulfillment_team AS team",
            "order_date",
            f"priority <=> '{CRITICAL}' AS critical",
        )
        .join(departures, "order_id", "left")
    )
    # `turn` breaks timestamp ties: apply departures, then measure the depth for new orders, then apply arrivals.
    queue_events = queue_intervals.selectExpr(
        "order_id",
        "team",
        "critical",
        """inline(array(
            struct(if(left_at > order_date, left_at, NULL) AS at, 0 AS turn, -1 AS change),
            struct(order_date AS at, 1 AS turn, 0 AS change),
            struct(if(left_at <= order_date, NULL, order_date) AS at, 2 AS turn, 1 AS change)))""",
    ).filter("at IS NOT NULL")
    queue_depths = in_order(
        queue_events,
        ["team"],
        ["at", "turn", "order_id"],
        orders_ahead=RunningSum("change"),
        critical_ahead=RunningSum(expr("if(critical, change, 0)")),
    )
    return queue_depths.filter("change = 0").selectExpr(
        "order_id", "team", "at AS order_date", "orders_ahead", "critical_ahead"
    )
