"""Headline KPIs by priority tier, by every combination of dimensions, and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    dense_rank,
    expr,
    grouping_id,
    lag,
    lead,
)

from stagewise.analytics.report import count_verdict, sum_and_count
from stagewise.domain import ON_TIME
from stagewise.functions.rounding import mean_hours, percent, rounded_percent
from stagewise.functions.times import to_calendar_day, to_year_month
from stagewise.operators.fact import LEAD_TIMES, with_sla_status
from stagewise.operators.lifecycle import FULFILLMENT
from stagewise.operators.quantiles import value_at_percent

CUBE_DIMENSIONS = ("region", "priority", "fulfillment_team", "product_category")


def on_time_rate_by_tier(fact: DataFrame) -> DataFrame:
    """Compute the on-time rate per priority tier over orders with a non-null SLA status."""
    on_time_count = count_verdict(ON_TIME)
    by_priority = (
        with_sla_status(fact).filter("priority IS NOT NULL").groupBy("priority")
    )
    return by_priority.agg(
        count("*").alias("orders"),
        on_time_count.alias("on_time"),
        rounded_percent(on_time_count, count("sla_status")).alias("on_time_rate"),
    )


def cancellation_rate(fact_with_cancelled: DataFrame) -> DataFrame:
    """Compute the percentage of logged orders that were cancelled. The input must include cancelled orders."""
    counts = fact_with_cancelled.selectExpr(
        "count(*) AS logged_orders", "count_if(was_cancelled = 1) AS cancelled_orders"
    )
    return counts.withColumn(
        "cancellation_rate", rounded_percent("cancelled_orders", "logged_orders")
    )


def build_kpi_cube(fact: DataFrame) -> DataFrame:
    """Compute KPIs and distinct buyer counts for every subset of the four dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8 for region down to 1 for category), which distinguishes
    subtotals from null dimension values. Orders are pre-aggregated per buyer before the cube expands the rows.
    """
    cycle_time_sum, delivered_count = sum_and_count("time_to_deliver_hours")
    per_buyer = (
        with_sla_status(fact)
        .groupBy(*CUBE_DIMENSIONS, "buyer_name")
        .agg(
            count("*").alias("placed"),
            count_verdict(ON_TIME).alias("on_time"),
            F.sum("was_backordered").alias("backordered"),
            cycle_time_sum.alias("cycle"),
            delivered_count.alias("delivered"),
        )
    )
    order_count = F.sum("placed")
    cube = per_buyer.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        order_count.alias("orders"),
        count_distinct("buyer_name").alias("buyers"),
        percent(F.sum("on_time"), order_count).alias("on_time_rate"),
        percent(F.sum("backordered"), order_count).alias("backorder_rate"),
        mean_hours(F.sum("cycle"), F.sum("delivered")).alias("avg_cycle_time_hrs"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def rolling_on_time_rate(
    fact: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute rolling order counts and on-time rates over ``window_days``, daily from each team's first order to its last."""
    team_window = Window.partitionBy("team").orderBy("date")
    daily_counts = (
        with_sla_status(fact)
        .filter("fulfillment_team IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(
            col("fulfillment_team").alias("team"),
            to_calendar_day("order_date").alias("date"),
        )
        .agg(count("*").alias("orders"), count_verdict(ON_TIME).alias("on_time"))
        .withColumn(
            "quiet_until", coalesce(date_sub(lead("date").over(team_window), 1), "date")
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(quiet_until, date))) AS days_later"
        )
        .selectExpr(
            "team",
            "date_add(date, days_later) AS date",
            "if(days_later = 0, orders, 0) AS orders",
            "if(days_later = 0, on_time, 0) AS on_time",
        )
    )
    trailing_windows = {
        days: team_window.rowsBetween(1 - days, Window.currentRow)
        for days in window_days
    }
    order_counts = {
        days: F.sum("orders").over(window) for days, window in trailing_windows.items()
    }
    rates = {
        days: percent(F.sum("on_time").over(window), order_counts[days])
        for days, window in trailing_windows.items()
    }
    return daily_counts.select(
        "team",
        "date",
        "orders",
        *(order_counts[days].alias(f"orders_{days}d") for days in window_days),
        *(rates[days].alias(f"on_time_rate_{days}d") for days in window_days),
    )


def decompose_on_time_rate_change(fact: DataFrame) -> DataFrame:
    """Compute each team's monthly on-time rate and decompose the change since its previous month with orders.

    Critical orders breach more often, so the rate can fall without any slowdown. ``change`` is split, in
    percentage points, into ``mix_effect`` (the shift in priority mix at the previous rates) and ``pace_effect``
    (the change in per-priority rates). A priority absent from the previous month uses that month's overall rate.
    """
    team_window, tier_window = (
        Window.partitionBy(*keys).orderBy("order_month")
        for keys in (["team"], ["team", "priority"])
    )
    monthly_by_tier = (
        with_sla_status(fact)
        .filter("fulfillment_team IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(
            col("fulfillment_team").alias("team"),
            to_year_month("order_date").alias("order_month"),
            "priority",
        )
        .agg(count("*").alias("placed"), count_verdict(ON_TIME).alias("on_time"))
        .withColumn("month_no", dense_rank().over(team_window))
        .withColumn(
            "before",
            lag(expr("(month_no, on_time / placed AS rate)")).over(tier_window),
        )
        .withColumn(
            "old_rate",
            expr("if(before.month_no = month_no - 1, 100 * before.rate, NULL)"),
        )
    )
    monthly_by_team = monthly_by_tier.groupBy("team", "order_month").agg(
        F.sum("placed").alias("orders"),
        percent(F.sum("on_time"), F.sum("placed")).alias("on_time_rate"),
        expr("zeroifnull(sum(placed * old_rate)) AS expected"),
        expr("sum(nvl2(old_rate, placed, 0)) AS comparable"),
    )
    return monthly_by_team.withColumn(
        "previous", lag("on_time_rate").over(team_window)
    ).selectExpr(
        "team",
        "order_month",
        "orders",
        "on_time_rate",
        "on_time_rate - previous AS change",
        "(expected - comparable * previous) / orders AS mix_effect",
        "change - mix_effect AS pace_effect",
    )


def lead_time_percentiles(
    fact: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the three lead times per region and priority, without interpolation.

    Lead times have two decimal places, so the size of each group's histogram is bounded by the time span of the
    data rather than the number of orders.
    """
    group_keys = ["region", "priority", "milestone"]
    stack_args_sql = ", ".join(
        f"'{FULFILLMENT.milestones[timestamp_col]}', {hours_col}"
        for hours_col, timestamp_col in LEAD_TIMES.items()
    )
    histogram = (
        fact.selectExpr(
            "region",
            "priority",
            f"stack({len(LEAD_TIMES)}, {stack_args_sql}) AS (milestone, hours)",
        )
        .filter("region IS NOT NULL AND priority IS NOT NULL AND hours IS NOT NULL")
        .groupBy(*group_keys, "hours")
        .count()
    )
    group_window = Window.partitionBy(*group_keys)
    ranked = histogram.withColumns(
        {
            "position": F.sum("count").over(group_window.orderBy("hours")),
            "size": F.sum("count").over(group_window),
        }
    )
    return ranked.groupBy(*group_keys).agg(
        F.sum("count").alias("orders"),
        *(
            value_at_percent("hours", "position", "size", p).alias(f"p{p}_hours")
            for p in percentiles
        ),
        F.max("hours").alias("max_hours"),
    )
