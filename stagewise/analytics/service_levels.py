"""Shipping SLA analyses: breaches by team, their severity and causes, and the effect of alternative limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    product,
    row_number,
)

from stagewise.domain import BREACHED, CANCELLED, DELIVERED, ON_TIME, SHIPPED
from stagewise.functions import sla
from stagewise.functions.rounding import percent, rounded_percent
from stagewise.functions.times import (
    MICROS_PER_HOUR,
    interval_between,
    exact_hours,
    hours_between,
    micros_between,
    to_year_month,
)
from stagewise.operators.fact import build_order_outcomes, shipped_orders
from stagewise.operators.itemsets import find_frequent_itemsets
from stagewise.operators.lifecycle import (
    ever_entered,
    first_entry,
    is_finished_work,
    max_event_time,
    log_sort_key,
    longest_step,
    build_steps,
)
from stagewise.operators.skew import lookup_join
from stagewise.schemas import LOG_ENTRIES_SCHEMA
from stagewise.sources.scratch import stash

_CEIL_HOURS_SQL = f"(micros + {MICROS_PER_HOUR - 1}) div {MICROS_PER_HOUR}"


def compare_sla_rules(outcomes: DataFrame) -> DataFrame:
    """Compare the default and extended SLA rules per priority, with and without orders that have no verdict."""
    order_count = count("*")
    extended_on_time = expr(f"count_if(extended = '{ON_TIME}')")
    return (
        outcomes.withColumn(
            "extended", sla.verdict_once_shipped("priority", "order_date", "shipped_at")
        )
        .groupBy("priority")
        .agg(
            order_count.alias("orders"),
            expr("count_if(extended IS NULL) AS no_verdict"),
            expr(
                f"count_if(sla_stage = '{BREACHED}' AND extended = '{ON_TIME}') AS flipped"
            ),
            rounded_percent(
                expr(f"count_if(sla_stage = '{ON_TIME}')"), order_count
            ).alias("default_rate"),
            rounded_percent(extended_on_time, count("extended")).alias(
                "extended_rate_known"
            ),
            rounded_percent(extended_on_time, order_count).alias("extended_rate_all"),
        )
    )


def find_overdue_open_orders(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Return open orders that are overdue as of the latest log event. The fact table marks these as On-Time."""
    open_orders = (
        logs.groupBy("order_id")
        .agg(
            ever_entered(SHIPPED, DELIVERED, CANCELLED).alias("closed"),
            F.max(log_sort_key()).alias("last"),
        )
        .filter("closed = 0")
    )
    return (
        orders.join(open_orders, "order_id")
        .withColumns({"due_at": sla.due_at(), "now": max_event_time(logs)})
        .filter("due_at < now")
        .select(
            "order_id",
            "fulfillment_team",
            "priority",
            "due_at",
            hours_between("due_at", "now").alias("hours_overdue"),
            expr("if(last.timestamp IS NULL, NULL, last.stage) AS current_stage"),
            hours_between("last.timestamp", "now").alias("idle_hours"),
        )
    )


def find_worst_breaches(outcomes: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` breaches per team and order month. Spark applies the limit per task before the shuffle."""
    breaches = outcomes.filter(
        "sla_breached = 1 AND fulfillment_team IS NOT NULL"
    ).select(
        col("fulfillment_team").alias("team"),
        to_year_month("order_date").alias("order_month"),
        "order_id",
        "buyer_name",
        "priority",
        sla.due_at().alias("due_at"),
        "shipped_at",
    )
    rank_window = Window.partitionBy("team", "order_month").orderBy(
        interval_between("due_at", "shipped_at").desc(), "order_id"
    )
    ranked = breaches.withColumn("position", row_number().over(rank_window))
    return ranked.filter(col("position") <= top_n).select(
        "team",
        "order_month",
        "position",
        "order_id",
        "buyer_name",
        "priority",
        hours_between("due_at", "shipped_at").alias("hours_over_limit"),
    )


def breach_bottlenecks(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Break down each team's breached orders by their longest pre-shipment stage.

    The fact table's bottleneck is usually transit, which follows shipment and so cannot cause a breach.
    Only intervals that start before the order's first shipment are considered here.
    """
    breached_outcomes = build_order_outcomes(orders, logs).filter(
        "sla_breached = 1 AND fulfillment_team IS NOT NULL"
    )
    breached = stash(
        breached_outcomes.select(
            "order_id", "fulfillment_team", "was_backordered", "shipped_at"
        )
    )
    history = lookup_join(
        logs.select(*LOG_ENTRIES_SCHEMA.names),
        breached.select("order_id", "shipped_at"),
        "order_id",
    )
    before_shipping = is_finished_work() & expr("entered_at < shipped_at")
    bottlenecks = (
        build_steps(
            stash(history.filter("timestamp <= shipped_at")), keep=["shipped_at"]
        )
        .groupBy("order_id")
        .agg(longest_step(before_shipping)["from_stage"].alias("bottleneck_stage"))
    )
    return (
        breached.join(bottlenecks, "order_id")
        .groupBy(col("fulfillment_team").alias("team"), "bottleneck_stage")
        .agg(
            count("*").alias("breached"), F.sum("was_backordered").alias("backordered")
        )
        .withColumn(
            "pct_of_team",
            percent("breached", F.sum("breached").over(Window.partitionBy("team"))),
        )
    )


def sweep_sla_limits(
    outcomes: DataFrame, limits: Sequence[int] = range(6, 169, 6)
) -> DataFrame:
    """Compute the on-time rate per priority for each candidate SLA limit, given in whole hours."""
    histogram = (
        shipped_orders(outcomes)
        .filter("priority IS NOT NULL")
        .withColumn("micros", micros_between("order_date", "shipped_at"))
        .groupBy("priority", expr(f"{_CEIL_HOURS_SQL} AS hour"))
        .count()
    )
    return (
        histogram.withColumn("limit_hours", explode(lit(list(limits))))
        .groupBy("priority", "limit_hours")
        .agg(
            expr("sum(count) AS shipped_orders"),
            expr("sum(if(hour > limit_hours, count, 0)) AS breached"),
        )
        .withColumn(
            "on_time_rate", percent(expr("shipped_orders - breached"), "shipped_orders")
        )
    )


def ship_time_survival(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve per priority: the share of orders still unshipped after each hour.

    Mean time to ship excludes unshipped orders and is therefore biased low. Here those orders remain
    at risk until they are censored at cancellation or at the end of the log.
    """
    end_times = (
        logs.filter("timestamp IS NOT NULL")
        .groupBy("order_id")
        .agg(
            first_entry(SHIPPED).alias("shipped_at"),
            first_entry(SHIPPED, CANCELLED).alias("ended_at"),
        )
    )
    hourly_counts = (
        orders.filter("priority IS NOT NULL")
        .join(end_times, "order_id")
        .withColumn("until", coalesce("ended_at", max_event_time(logs)))
        .filter("until >= order_date")
        .withColumn("micros", micros_between("order_date", "until"))
        .groupBy("priority", expr(f"{_CEIL_HOURS_SQL} AS hour"))
        .agg(
            expr("count(*) AS ending"),
            expr("count_if(shipped_at = ended_at) AS shipped"),
        )
    )
    priority_window = Window.partitionBy("priority")
    return hourly_counts.withColumn(
        "at_risk", F.sum("ending").over(priority_window.orderBy(desc("hour")))
    ).select(
        "priority",
        "hour",
        "at_risk",
        "shipped",
        expr("ending - shipped AS censored"),
        product(expr("1 - shipped / at_risk"))
        .over(priority_window.orderBy("hour"))
        .alias("unshipped_share"),
    )


def backorder_impact(outcomes: DataFrame) -> DataFrame:
    """Compare ship times and breach rates of backordered (held) and other (clear) orders per category and priority."""
    cohorts = {"held": "was_backordered = 1", "clear": "was_backordered = 0"}
    metrics = {
        "orders": "count(*)",
        "ship_hours": "avg(ship_hours)",
        "breach_rate": "avg(100 * sla_breached)",
    }
    return (
        shipped_orders(outcomes)
        .filter("product_category IS NOT NULL AND priority IS NOT NULL")
        .withColumn("ship_hours", exact_hours("order_date", "shipped_at"))
        .groupBy("product_category", "priority")
        .agg(
            *(
                expr(f"{aggregate} FILTER (WHERE {condition}) AS {cohort}_{metric}")
                for metric, aggregate in metrics.items()
                for cohort, condition in cohorts.items()
            )
        )
    )


def find_breach_patterns(
    fact: DataFrame, min_support_denominator: int = 200
) -> DataFrame:
    """Find frequent itemsets of order attributes, with their breach rate and its lift over the overall rate."""
    dimensions = [
        "buyer_name",
        "fulfillment_team",
        "priority",
        "product_category",
        "region",
        "weekday",
    ]
    orders = fact.withColumn("weekday", expr("weekday(order_date) + 1"))
    return find_frequent_itemsets(
        orders, dimensions, "sla_breached", min_support_denominator
    ).withColumnsRenamed({"holders": "orders", "hits": "breached"})
