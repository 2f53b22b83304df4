"""Segment buyers by order frequency, order size, urgency and cancellation rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit

from stagewise.domain import CANCELLED, CRITICAL, EXPEDITED
from stagewise.functions.columns import to_flag
from stagewise.sources.scratch import stash_measured

_FEATURE_EXPRS = ("ln(orders)", "log1p(avg_units)", "urgent_share", "cancelled_share")


def build_buyer_profiles(
    orders: DataFrame, logs: DataFrame, min_orders: int = 5
) -> DataFrame:
    """Aggregate order metrics for each buyer with at least ``min_orders`` orders."""
    cancelled_orders = (
        logs.filter(col("stage") == CANCELLED)
        .selectExpr("order_id", "1 AS cancelled")
        .distinct()
    )
    return (
        orders.filter("buyer_name IS NOT NULL")
        .join(cancelled_orders, "order_id", "left")
        .groupBy("buyer_name")
        .agg(
            count("*").alias("orders"),
            expr("avg(greatest(total_units, 0)) AS avg_units"),
            avg(to_flag(col("priority").isin(CRITICAL, EXPEDITED))).alias(
                "urgent_share"
            ),
            expr("avg(zeroifnull(cancelled)) AS cancelled_share"),
        )
        .filter(col("orders") >= min_orders)
    )


def segment_buyers(
    profiles: DataFrame, num_segments: int = 4, seed: int = 7
) -> DataFrame:
    """Assign a ``segment`` by k-means on standardized features. Order count and average units are log-scaled."""
    profiles, stats = stash_measured(
        profiles,
        buyers=count("*"),
        means=array(*(expr(f"avg({feature_expr})") for feature_expr in _FEATURE_EXPRS)),
        deviations=array(
            *(expr(f"stddev_pop({feature_expr})") for feature_expr in _FEATURE_EXPRS)
        ),
    )
    if not stats["buyers"]:
        return profiles.withColumn("segment", lit(0))
    scaled_features = [
        (expr(feature_expr) - mean) / stddev if stddev else lit(0.0)
        for feature_expr, mean, stddev in zip(
            _FEATURE_EXPRS, stats["means"], stats["deviations"], strict=True
        )
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
