"""Buyer analytics: order value, service levels, distinct counts and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    unix_date,
    xxhash64,
    zeroifnull,
)

from stagewise.functions.columns import finite_or_null
from stagewise.functions.text import normalize_name
from stagewise.functions.times import to_calendar_day
from stagewise.operators.components import connected_components
from stagewise.operators.fact import shipped_orders
from stagewise.operators.ordering import RowNumber, RunningSum, GroupSum, in_order
from stagewise.operators.skew import lookup_join
from stagewise.operators.spelling import build_single_edit_edges
from stagewise.sources.scratch import stash

# A sketch of 2^14 registers has a standard error of 0.8 percent.
SKETCH_LOG_SIZE = 14


def build_buyer_scorecard(fact: DataFrame) -> DataFrame:
    """Rank buyers by order value, summed exactly to the cent, with cumulative share and service metrics."""
    buyers = stash(
        fact.filter("buyer_name IS NOT NULL")
        .groupBy("buyer_name")
        .agg(
            count("*").alias("orders"),
            F.sum("sla_breached").alias("breached"),
            F.sum("was_backordered").alias("backordered"),
            F.max("order_date").alias("last_order_at"),
            zeroifnull(
                F.sum(finite_or_null("order_value_usd").cast("decimal(38,2)"))
            ).alias("value"),
        )
    )
    ranked = in_order(
        buyers.selectExpr("*", "-value AS smallness"),
        [],
        ["smallness", "buyer_name"],
        position=RowNumber(),
        value_so_far=RunningSum("value"),
        all_value=GroupSum("value"),
    )
    return ranked.selectExpr(
        *buyers.drop("value").columns,
        "double(value) AS value_usd",
        "position",
        "100 * try_divide(double(value_so_far), double(all_value)) AS cumulative_pct",
    )


def find_breach_streaks(outcomes: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive SLA breaches in each buyer's shipped orders.

    Uses gaps and islands: the running count of on-time orders is constant within a streak and identifies it.
    """
    shipments = stash(
        shipped_orders(outcomes)
        .filter("buyer_name IS NOT NULL")
        .selectExpr(
            "buyer_name", "order_date", "order_id", "1 - sla_breached AS on_time"
        )
    )
    sort_key = struct("order_date", "order_id")
    with_streak_ids = in_order(
        shipments,
        ["buyer_name"],
        ["order_date", "order_id"],
        run=RunningSum("on_time"),
        last_run=GroupSum("on_time"),
    )
    return (
        with_streak_ids.filter("on_time = 0")
        .groupBy("buyer_name", "run", "last_run")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("orders"),
        )
        .filter(col("orders") >= min_length)
        .selectExpr(
            "buyer_name",
            "first.order_id AS first_order_id",
            "last.order_id AS last_order_id",
            "first.order_date AS started_at",
            "last.order_date AS ended_at",
            "orders",
            "run = last_run AS ongoing",
        )
    )


def estimate_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Estimate daily, trailing 28-day and cumulative distinct buyers per region.

    Builds one HyperLogLog sketch per region and day; longer periods merge sketches to avoid rescanning the orders.
    """
    # Hash the names first because the sketch ignores empty strings.
    daily_sketches = (
        orders.filter(
            "region IS NOT NULL AND buyer_name IS NOT NULL AND order_date IS NOT NULL"
        )
        .groupBy("region", to_calendar_day("order_date").alias("date"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(xxhash64("buyer_name"), SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    region_window = Window.partitionBy("region").orderBy(unix_date("date"))
    merged_sketch = hll_union_agg("sketch")
    return daily_sketches.select(
        "region",
        "date",
        "orders",
        hll_sketch_estimate("sketch").alias("buyers_day"),
        hll_sketch_estimate(
            merged_sketch.over(region_window.rangeBetween(-27, 0))
        ).alias("buyers_28d"),
        hll_sketch_estimate(merged_sketch.over(region_window)).alias("buyers_to_date"),
    )


def cluster_buyer_names(orders: DataFrame) -> DataFrame:
    """Cluster spelling variants of buyer names and map each variant to a canonical name.

    Two names match if their letters and digits are within an edit distance of one, ignoring case. Each cluster is
    a connected component of the match graph, and its canonical name is the variant with the most orders.
    """
    names = stash(
        orders.filter("buyer_name IS NOT NULL")
        .groupBy("buyer_name")
        .agg(count("*").alias("orders"))
        .withColumn("form", normalize_name("buyer_name"))
        # A name with no letters or digits matches no other name, so it gets its own id.
        .withColumn(
            "id", expr("unhex(sha2(if(form = '', ' ' || buyer_name, form), 256))")
        )
    )
    edges = build_single_edit_edges(
        names.filter("form <> ''").select("id", "form").distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "id")
    members = stash(
        lookup_join(names, components, "id", "left").selectExpr(
            "buyer_name", "orders", "coalesce(component, id) AS cluster"
        )
    )
    clusters = members.groupBy("cluster").agg(
        expr("min(struct(-orders, buyer_name)).buyer_name AS canonical_name"),
        count("*").alias("cluster_names"),
        F.sum("orders").alias("cluster_orders"),
    )
    return lookup_join(members, clusters, "cluster").drop("cluster")
