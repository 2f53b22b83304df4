"""Forecast each team's daily order volume from weekly seasonality and trend."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    expr,
    try_divide,
    weekday,
    zeroifnull,
)

from stagewise.functions.times import to_calendar_day


def forecast_daily_volume(
    orders: DataFrame, horizon_days: int = 14, half_life_weeks: float = 12
) -> DataFrame:
    """Forecast each team's daily order count for the ``horizon_days`` after the last order date.

    Uses the full history, with weights that decay exponentially with a half-life of ``half_life_weeks``.
    """
    daily_counts = _build_dense_daily_counts(orders, horizon_days, held_out_days=0)
    return (
        _with_forecast(daily_counts, half_life_weeks)
        .filter("day >= 0")
        .select("team", "date", "forecast_orders")
    )


def backtest_daily_volume(
    orders: DataFrame, horizon_days: int = 14, half_life_weeks: float = 12
) -> DataFrame:
    """Hold out the last ``horizon_days`` of orders and return their forecasts alongside the actual counts.

    ``baseline_orders`` is the mean of the last four training days with the same weekday.
    """
    daily_counts = _build_dense_daily_counts(
        orders, horizon_days, held_out_days=horizon_days
    )
    four_week_sum = F.sum(expr("if(day BETWEEN -28 AND -1, orders, 0)")).over(
        _team_weekday_window()
    )
    return (
        _with_forecast(daily_counts, half_life_weeks)
        .withColumn("baseline_orders", four_week_sum / 4)
        .filter("day >= 0")
        .selectExpr(
            "team",
            "date",
            "orders AS actual_orders",
            "baseline_orders",
            "forecast_orders",
        )
    )


def _build_dense_daily_counts(
    orders: DataFrame, horizon_days: int, held_out_days: int
) -> DataFrame:
    """Count orders per team and day across the history and the horizon, filling missing days with zero.

    ``day`` is the offset from the first day of the horizon. Teams with no orders before that day are excluded.
    """
    valid_orders = orders.filter(
        "fulfillment_team IS NOT NULL AND order_date IS NOT NULL"
    )
    origin = valid_orders.agg(
        date_sub(to_calendar_day(F.max("order_date")), held_out_days - 1)
    ).scalar()
    return (
        valid_orders.groupBy(
            col("fulfillment_team").alias("team"),
            to_calendar_day("order_date").alias("date"),
        )
        .agg(count("*").alias("orders"))
        .withColumn("origin", origin)
        .withColumn("day", datediff("date", "origin"))
        .groupBy("team", "origin")
        .agg(
            F.min("day").alias("first_day"),
            expr("map_from_entries(collect_list((day, orders))) AS by_day"),
        )
        .filter("first_day < 0")
        .selectExpr("*", f"explode(sequence(first_day, {horizon_days - 1})) AS day")
        .selectExpr(
            "team",
            "day",
            "date_add(origin, day) AS date",
            "zeroifnull(by_day[day]) AS orders",
        )
        .withColumn("weekday", weekday("date"))
    )


def _with_forecast(daily_counts: DataFrame, half_life_weeks: float) -> DataFrame:
    """Add ``forecast_orders``: the weekday's level times a linear trend shared by all of the team's weekdays.

    Fits only on days before the horizon. Outliers such as promotions and outages are excluded: days that differ from
    their weekday's weighted median by more than half that median plus three Poisson standard deviations.
    """
    weekday_window = _team_weekday_window()
    team_window = Window.partitionBy("team")

    def weighted_mean(col_name: str, window: WindowSpec) -> Column:
        return try_divide(
            expr(f"sum(weight * {col_name})").over(window), F.sum("weight").over(window)
        )

    levels = (
        daily_counts.withColumn(
            "recency", expr(f"if(day < 0, pow(2, day / {7 * half_life_weeks}), 0)")
        )
        .withColumn(
            "typical",
            expr("percentile(orders, 0.5, ceil(recency * 1e9))").over(weekday_window),
        )
        .withColumn(
            "weight",
            expr(
                "if(abs(orders - typical) <= typical / 2 + 3 * sqrt(typical + 1), recency, 0)"
            ),
        )
        .withColumns(
            {
                "level": weighted_mean("orders", weekday_window),
                "ahead": col("day") - weighted_mean("day", weekday_window),
            }
        )
    )
    # Add 1 to the denominator so that a team with only one week of history gets zero growth.
    growth = expr("sum(weight * ahead * (orders - level))").over(team_window) / (
        expr("sum(weight * ahead * ahead * level)").over(team_window) + 1
    )
    fitted = levels.withColumns(
        {"growth": zeroifnull(growth), "overall": weighted_mean("orders", team_window)}
    )
    return fitted.withColumn(
        "forecast_orders",
        expr("greatest(coalesce(level * (1 + growth * ahead), overall), 0)"),
    )


def _team_weekday_window() -> WindowSpec:
    return Window.partitionBy("team", "weekday")
