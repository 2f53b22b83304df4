"""Anomaly scoring for orders, so that operations staff can review the most unusual ones first.

The score is the sum of two negative log probabilities. ``route_score`` measures how rare the order's route is.
``measure_score`` does the same jointly for its stage dwell times, size and value: each is standardized against
the order's peer group, and a heavy-tailed model of their joint distribution also detects multivariate outliers
whose values look normal individually, such as a high order value with very few units.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asinh,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    isnull,
    lit,
    ln,
    log1p,
    when,
    zeroifnull,
)

from stagewise.analytics.dwell import dwell_aggregates
from stagewise.domain import KNOWN_STAGES, ROUTE, SHIPPED, WORKING_STAGES
from stagewise.functions.columns import finite_or_null, index_in
from stagewise.functions.times import MICROS_PER_HOUR
from stagewise.operators.lifecycle import entries, is_last_duplicate, build_steps
from stagewise.operators.skew import lookup_join
from stagewise.sources.scratch import stash, stash_measured

# Measure -> its peer group column. Transit time depends on the region, other stages on the crew.
PEER_GROUP_COLUMNS = {
    **{stage: "region" if stage == SHIPPED else "crew" for stage in WORKING_STAGES},
    "units": "product_category",
    "value": "product_category",
}
MEASURES = list(PEER_GROUP_COLUMNS)
# Orders in a peer group smaller than this fall back to the global statistics.
MIN_PEER_GROUP_SIZE = 30
# The probability of a mean squared distance above m is modeled as (1 + m / TAIL_INDEX) ** -TAIL_INDEX.
TAIL_INDEX = 3
# An order gets a main reason if either component of its score has a probability below 1 in 20.
NOTABLE_SCORE_THRESHOLD = math.log(20)

_STANDARD_NORMAL_IQR = 1.349
# Lower bounds that prevent division by zero when a measure is constant or two are perfectly correlated.
_MIN_SPREAD = 0.05
_MIN_VARIANCE = 0.05


def compute_anomaly_scores(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row per order with its ``anomaly_score``, both score components, route and any ``main_reason``."""
    profiles_df, metrics = stash_measured(
        _build_order_profiles(orders, logs), orders=count("*")
    )
    z_scores_df = _compute_robust_z_scores(profiles_df)
    contributions_df = z_scores_df.withColumns(
        _compute_mahalanobis_contributions(z_scores_df)
    )
    # A route is a subset of 13 fixed labels, so this table is bounded in size and safe to broadcast.
    route_scores_df = profiles_df.groupBy("route").agg(
        ln(lit(metrics["orders"]) / count("*")).alias("route_score")
    )

    mean_squared_distance = expr(f"({' + '.join(MEASURES)}) / greatest(measured, 1)")
    reasons = {
        name: f"time in {name}" if name in WORKING_STAGES else name for name in MEASURES
    }
    top_measure = greatest(
        *(
            expr(f"({name} AS share, '{text}' AS reason)")
            for name, text in reasons.items()
        )
    )
    reason = when(expr("route_score > measure_score"), "route").otherwise(
        top_measure["reason"]
    )
    return (
        contributions_df.join(broadcast(route_scores_df), "route")
        .withColumn(
            "measure_score", log1p(mean_squared_distance / TAIL_INDEX) * TAIL_INDEX
        )
        .select(
            "order_id",
            expr("route_score + measure_score AS anomaly_score"),
            "route_score",
            "measure_score",
            "route",
            when(
                greatest("route_score", "measure_score") > NOTABLE_SCORE_THRESHOLD,
                reason,
            ).alias("main_reason"),
        )
    )


def _build_order_profiles(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Build each order's route string, peer groups and asinh-scaled measures (log-like, but defined for any sign)."""
    log_stats_df = (
        build_steps(entries(logs))
        .filter(is_last_duplicate())
        .withColumn("next_order", index_in("to_stage", ROUTE))
        .groupBy("order_id")
        .agg(
            *dwell_aggregates(),
            expr("bit_or(shiftleft(1, stage_order)) AS visited"),
            expr(
                f"bool_or(next_order < stage_order AND stage_order < {len(ROUTE)}) AS went_back"
            ),
            count("*").alias("entries"),
        )
    )
    conditions = {
        **{
            stage: f"getbit(visited, {index}) = 1"
            for index, stage in enumerate([*KNOWN_STAGES, "unknown stage"])
        },
        "backward step": "went_back",
        "rework": "entries > bit_count(visited)",
        "heavy rework": "entries > 3 * bit_count(visited)",
    }
    route = concat_ws(
        ", ",
        *(
            expr(f"if({condition}, '{label}', NULL)")
            for label, condition in conditions.items()
        ),
    )
    profiles_df = orders.join(log_stats_df, "order_id", "left").select(
        "order_id",
        when(isnull("visited"), "no log").otherwise(route).alias("route"),
        concat_ws("/", "fulfillment_team", "priority").alias("crew"),
        "region",
        "product_category",
        *(
            expr(f"asinh({stage} / {MICROS_PER_HOUR}) AS {stage}")
            for stage in WORKING_STAGES
        ),
        finite_or_null(asinh("total_units")).alias("units"),
        finite_or_null(asinh("order_value_usd")).alias("value"),
    )
    return profiles_df.withColumn(
        "measured", expr(" + ".join(f"nvl2({name}, 1, 0)" for name in MEASURES))
    )


def _compute_robust_z_scores(profiles_df: DataFrame) -> DataFrame:
    """Replace each measure with its robust z-score, or with 0 if the measure is missing."""
    peer_stats_df = stash(_compute_peer_stats(profiles_df))
    global_stats = dict(
        peer_stats_df.filter("peers IS NULL").select("measure", "scale").collect()
    )
    joined_df = profiles_df
    for peer_col in dict.fromkeys(PEER_GROUP_COLUMNS.values()):
        measures = [name for name in MEASURES if PEER_GROUP_COLUMNS[name] == peer_col]
        grouped = peer_stats_df.filter(col("measure").isin(measures)).groupBy(
            col("peers").alias(peer_col)
        )
        lookup_df = grouped.agg(
            *(
                expr(f"max(if(measure = '{name}', scale, NULL)) AS {name}_scale")
                for name in measures
            )
        )
        joined_df = lookup_join(joined_df, lookup_df, peer_col, "left")

    def z_score(name: str) -> Column:
        scale = coalesce(f"{name}_scale", lit(global_stats.get(name, [0.0, 1.0])))
        return zeroifnull((col(name) - scale[0]) / scale[1])

    return stash(
        joined_df.withColumns({name: z_score(name) for name in MEASURES}).select(
            *profiles_df.columns
        )
    )


def _compute_peer_stats(profiles_df: DataFrame) -> DataFrame:
    """Compute each measure's median and scaled IQR per peer group. Rows with null ``peers`` hold global statistics."""
    peer_args = [
        f"'{name}', {peer_col}, nvl2({peer_col}, {name}, NULL)"
        for name, peer_col in PEER_GROUP_COLUMNS.items()
    ]
    global_args = [f"'{name}', NULL, {name}" for name in MEASURES]
    unpivot_expr = f"stack({2 * len(MEASURES)}, {', '.join(peer_args + global_args)}) AS (measure, peers, amount)"
    spread_expr = f"greatest((quartiles[2] - quartiles[0]) / {_STANDARD_NORMAL_IQR}, {_MIN_SPREAD})"
    return (
        profiles_df.selectExpr(unpivot_expr)
        .filter("amount IS NOT NULL")
        .groupBy("measure", "peers", expr("rint(amount * 100) / 100 AS amount"))
        .count()
        .groupBy("measure", "peers")
        .agg(
            expr("sum(count) AS size"),
            expr("percentile(amount, array(0.25, 0.5, 0.75), count) AS quartiles"),
        )
        .filter(f"peers IS NULL OR size >= {MIN_PEER_GROUP_SIZE}")
        .selectExpr("measure", "peers", f"array(quartiles[1], {spread_expr}) AS scale")
    )


def _compute_mahalanobis_contributions(z_scores_df: DataFrame) -> dict[str, Column]:
    """Return each measure's contribution to the squared Mahalanobis distance.

    The covariance is estimated from clipped z-scores so that outliers do not distort it.
    """
    clipped_df = z_scores_df.selectExpr(
        *(f"greatest(-3, least(3, {name})) AS {name}" for name in MEASURES)
    )
    covariance_exprs = [
        f"zeroifnull(avg({x} * {y}))"
        for x, y in combinations_with_replacement(MEASURES, 2)
    ]
    covariance = _MIN_VARIANCE * np.eye(len(MEASURES))
    covariance[np.triu_indices(len(MEASURES))] += clipped_df.selectExpr(
        *covariance_exprs
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    whitening_matrix = eigenvectors / np.sqrt(eigenvalues) @ eigenvectors.T

    contributions = {}
    for name, weights in zip(MEASURES, whitening_matrix, strict=True):
        terms = [
            f"{weight:.9e} * {measure}"
            for weight, measure in zip(weights, MEASURES, strict=True)
        ]
        contributions[name] = expr(f"pow({' + '.join(terms)}, 2)")
    return contributions
