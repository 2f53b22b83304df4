"""Dwell time analytics per stage: percentiles, outliers, bottlenecks and causes of slowdowns.

An order's *dwell time* in a working stage is the total time from each of its entries into that stage to its
next log row. Except for :func:`team_bottlenecks`, the analyses take the output of :func:`compute_dwell_times`.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    percentile_approx,
    when,
)

from stagewise.domain import CANCELLED, WORKING_STAGES
from stagewise.functions.rounding import rounded_mean_hours
from stagewise.functions.times import MICROS_PER_HOUR, to_calendar_day, micros_between
from stagewise.operators.clipping import sigma_clip
from stagewise.operators.lifecycle import (
    ever_entered,
    is_finished_work,
    longest_step,
    build_steps,
)
from stagewise.operators.ordering import SLICE_COL
from stagewise.operators.quantiles import compute_exact_quantiles
from stagewise.operators.skew import lookup_join
from stagewise.schemas import DOUBLE, LONG, TEXT, build_schema
from stagewise.sources.scratch import stash

_GROUP_KEYS = ["team", "stage"]
_FACTORS_SCHEMA = build_schema(
    build_schema(stage=TEXT, team=TEXT, region=TEXT, orders=LONG),
    base_hours=DOUBLE,
    team_factor=DOUBLE,
    region_factor=DOUBLE,
)


def team_bottlenecks(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute the mean interval duration and bottleneck count per team and stage, excluding cancelled orders."""
    is_completed_step = is_finished_work()
    totals = expr(
        "(from_stage AS stage, count(*) AS visits, count(hundredths) AS timed, sum(hundredths) AS time)"
    )
    per_stage = (
        build_steps(logs)
        .where(is_completed_step | (col("from_stage") == CANCELLED))
        .groupBy("order_id", SLICE_COL, "from_stage")
        .agg(totals.alias("totals"), longest_step(is_completed_step).alias("longest"))
    )
    # The collected list is bounded to one element per stage and slice, regardless of the order's row count.
    per_order = per_stage.groupBy("order_id").agg(
        ever_entered(CANCELLED, stage="from_stage").alias("was_cancelled"),
        expr("min(longest).from_stage AS bottleneck_stage"),
        collect_list("totals").alias("stages"),
    )
    return (
        _teams(orders)
        .join(per_order.where("was_cancelled = 0"), "order_id")
        .withColumn(
            "bottleneck_index",
            expr("array_position(stages.stage, bottleneck_stage) - 1"),
        )
        .selectExpr("team", "bottleneck_index", "posexplode(stages) AS (index, totals)")
        .groupBy("team", "totals.stage")
        .agg(
            F.sum("totals.visits").alias("intervals"),
            rounded_mean_hours(F.sum("totals.time"), F.sum("totals.timed")).alias(
                "avg_hours"
            ),
            expr("count_if(index = bottleneck_index) AS bottleneck_orders"),
        )
    )


def dwell_aggregates() -> list[Column]:
    """Return one aggregate per working stage, named after it, that sums an order's dwell time in microseconds."""
    stage = col("from_stage")
    micros = micros_between("entered_at", "exited_at")
    return [F.sum(when(stage == name, micros)).alias(name) for name in WORKING_STAGES]


def compute_dwell_times(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute dwell time (``micros``) per order and exited working stage, for orders assigned to a team."""
    per_order = (
        build_steps(logs.where("timestamp IS NOT NULL"))
        .groupBy("order_id")
        .agg(*dwell_aggregates())
    )
    order_teams = _teams(orders)
    return (
        order_teams.join(per_order, "order_id")
        .unpivot(order_teams.columns, list(WORKING_STAGES), "stage", "micros")
        .where("micros IS NOT NULL")
    )


def approximate_percentiles(
    dwell_times: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate dwell time percentiles per team and stage with a mergeable sketch (rank error at most 0.05 percent)."""
    estimates = percentile_approx("micros", [p / 100 for p in percentiles], 2_000)
    return dwell_times.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("orders"),
        *(
            (estimates[index] / MICROS_PER_HOUR).alias(f"p{p}_hours")
            for index, p in enumerate(percentiles)
        ),
    )


def find_dwell_outliers(dwell_times: DataFrame) -> DataFrame:
    """Find dwell times above Tukey's outer fence (Q3 + 3 * IQR) for their team and stage."""
    dwell_times = stash(dwell_times.select("order_id", *_GROUP_KEYS, "micros"))
    quartiles = compute_exact_quantiles(
        dwell_times, _GROUP_KEYS, "micros", {"lower": 25, "upper": 75}
    )
    fences = stash(
        quartiles.selectExpr(*_GROUP_KEYS, "upper + 3 * (upper - lower) AS fence")
    )
    return (
        lookup_join(dwell_times, fences, _GROUP_KEYS)
        .where("micros > fence")
        .select(
            "order_id",
            "stage",
            "team",
            _hours("micros", "dwell_hours"),
            _hours("fence", "fence_hours"),
        )
    )


def compute_control_limits(dwell_times: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the mean dwell time and upper control limit per team and stage after sigma clipping outliers."""
    return sigma_clip(
        stash(dwell_times.select(*_GROUP_KEYS, "micros")), _GROUP_KEYS, "micros", sigmas
    ).select(
        *_GROUP_KEYS,
        col("values").alias("orders"),
        "kept",
        col("removals").alias("rounds"),
        _hours("mean", "mean_hours"),
        _hours(f"mean + {sigmas} * deviation", "upper_limit_hours"),
    )


def fit_slowdown_factors(dwell_times: DataFrame) -> DataFrame:
    """Model each stage's dwell time as ``base_hours * team_factor * region_factor``.

    Simple means penalize teams that serve slow regions; least squares on log dwell times separates the two
    effects. The fit depends only on each cell's count and mean, so each stage is solved from one row per team and
    region. Both factors are normalized to a geometric mean of 1 over the stage's dwell times.
    """

    def fit_stage(cell_stats: pd.DataFrame) -> pd.DataFrame:
        weights = cell_stats["orders"].to_numpy(dtype=float)
        log_hours = cell_stats["log_hours"].to_numpy()
        team_dummies, region_dummies = (
            pd.get_dummies(cell_stats[name]).to_numpy(dtype=float)
            for name in ("team", "region")
        )
        sqrt_weights = np.sqrt(weights)
        coefs = np.linalg.lstsq(
            np.hstack([team_dummies, region_dummies]) * sqrt_weights[:, None],
            log_hours * sqrt_weights,
            rcond=1e-11,
        )[0]
        team_effects = team_dummies @ coefs[: team_dummies.shape[1]]
        region_effects = region_dummies @ coefs[team_dummies.shape[1] :]
        return cell_stats.drop(columns="log_hours").assign(
            base_hours=np.exp(np.average(log_hours, weights=weights)),
            team_factor=np.exp(
                team_effects - np.average(team_effects, weights=weights)
            ),
            region_factor=np.exp(
                region_effects - np.average(region_effects, weights=weights)
            ),
        )

    return (
        dwell_times.where("region IS NOT NULL AND micros > 0")
        .groupBy("stage", "team", "region")
        .agg(
            count("*").alias("orders"),
            expr(f"avg(ln(micros / {MICROS_PER_HOUR})) AS log_hours"),
        )
        .groupBy("stage")
        .applyInPandas(fit_stage, _FACTORS_SCHEMA)
        .withColumn("fitted_hours", expr("base_hours * team_factor * region_factor"))
    )


def detect_change_points(dwell_times: DataFrame, min_days: int = 7) -> DataFrame:
    """Find the order date with the strongest shift in daily median dwell time for each team and stage.

    The series is split into two segments of at least ``min_days`` each, minimizing the sum of squared deviations
    from the segment means. Ties resolve to the earliest split.
    """
    dated_dwell_times = dwell_times.where("order_date IS NOT NULL").select(
        *_GROUP_KEYS, to_calendar_day("order_date").alias("day"), "micros"
    )
    daily_medians = compute_exact_quantiles(
        dated_dwell_times, [*_GROUP_KEYS, "day"], "micros", {"median": 50}
    )
    group_window = Window.partitionBy(*_GROUP_KEYS)
    preceding_window = group_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    decimal_median = col("median").cast("decimal(18,0)")
    candidate_splits = daily_medians.select(
        *_GROUP_KEYS,
        "day",
        count("*").over(group_window).alias("days"),
        F.sum(decimal_median).over(group_window).alias("total"),
        count("*").over(preceding_window).alias("days_before"),
        F.sum(decimal_median).over(preceding_window).alias("total_before"),
    ).where(f"days_before >= {min_days} AND days - days_before >= {min_days}")
    # Proportional to the split's reduction in squared error. The numerator is exact, so ties are preserved.
    gain_sql = "pow(days * total_before - days_before * total, 2) / (days_before * (days - days_before))"
    best_splits = candidate_splits.groupBy(*_GROUP_KEYS, "days", "total").agg(
        expr(f"min(struct(-{gain_sql}, day, days_before, total_before)) AS split")
    )
    return best_splits.select(
        *_GROUP_KEYS,
        "days",
        col("split.day").alias("change_date"),
        _hours("double(split.total_before) / split.days_before", "before_hours"),
        _hours(
            "double(total - split.total_before) / (days - split.days_before)",
            "after_hours",
        ),
    )


def _teams(orders: DataFrame) -> DataFrame:
    assigned_orders = orders.where("fulfillment_team IS NOT NULL")
    return assigned_orders.selectExpr(
        "order_id", "fulfillment_team AS team", "region", "order_date"
    )


def _hours(micros_sql: str, alias: str) -> Column:
    return expr(f"({micros_sql}) / {MICROS_PER_HOUR} AS {alias}")
