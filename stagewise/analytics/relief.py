"""What-if analysis: estimated savings if a team matched its peers' dwell time in one warehouse stage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, isnotnull, least, when

from stagewise.domain import ROUTE, SHIPPED
from stagewise.functions import sla
from stagewise.functions.times import MICROS_PER_HOUR, micros_between
from stagewise.operators.fact import build_order_outcomes, shipped_orders
from stagewise.operators.lifecycle import build_steps
from stagewise.operators.ordering import GroupSize, RowNumber, in_order
from stagewise.operators.quantiles import value_at_percent
from stagewise.operators.skew import lookup_join
from stagewise.sources.scratch import stash

WAREHOUSE_STAGES = ROUTE[: ROUTE.index(SHIPPED)]

_GROUP_KEYS = ["team", "stage"]
# Log-scale dwell time buckets, about 1% wide. The width affects how many rows are sorted, not the results.
_DWELL_BUCKET_SQL = "floor(64 * log2(dwell))"


def estimate_bottleneck_savings(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Estimate SLA breaches ``avoided`` and hours saved per team and stage if dwell time fell to the peer median.

    Dwell time is clipped to the interval between order placement and first shipment. The estimate scales each of a
    team's dwell times in the stage by peer median / team median. A team no slower than its peers saves nothing.
    """
    overdue = micros_between(sla.due_at(), "shipped_at").alias("overdue")
    outcomes = shipped_orders(build_order_outcomes(orders, logs)).withColumnRenamed(
        "fulfillment_team", "team"
    )
    shipped = stash(
        outcomes.filter("team IS NOT NULL").select(
            "order_id", "team", "order_date", "shipped_at", overdue
        )
    )
    dwell_times = _compute_warehouse_dwells(shipped, logs)
    team_totals = shipped.groupBy("team").agg(
        expr("count(*) AS orders"), expr("count_if(overdue > 0) AS breached")
    )

    # A breach is avoided if overdue <= dwell * gain / own. Cross-multiply to keep the comparison exact.
    avoided_sql = "overdue::decimal(19, 0) * own::decimal(18, 0) <= dwell::decimal(19, 0) * gain::decimal(18, 0)"
    savings = (
        lookup_join(
            dwell_times, stash(_compute_team_and_peer_medians(dwell_times)), _GROUP_KEYS
        )
        .withColumn("gain", expr("greatest(own - peers, 0)"))
        .groupBy(*_GROUP_KEYS, "own", "peers", "gain")
        .agg(
            expr(f"count_if(overdue > 0 AND {avoided_sql}) AS avoided"),
            expr("sum(dwell::decimal(28, 0)) AS total"),
        )
    )
    return savings.join(team_totals, "team").selectExpr(
        *_GROUP_KEYS,
        f"own / {MICROS_PER_HOUR} AS team_hours",
        f"peers / {MICROS_PER_HOUR} AS peer_hours",
        "orders",
        "breached",
        "avoided",
        f"double(total) * (gain / own) / {MICROS_PER_HOUR} AS saved_hours",
    )


def _compute_warehouse_dwells(shipped: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each order's positive ``dwell`` per warehouse stage, in microseconds.

    Stages are pivoted to columns so that the totals are shuffled and materialized as one row per order.
    """
    steps = build_steps(logs.filter("timestamp IS NOT NULL")).withColumnRenamed(
        "from_stage", "stage"
    )
    completed_steps = steps.filter(
        col("stage").isin(*WAREHOUSE_STAGES) & isnotnull("exited_at")
    )
    clipped_dwell = micros_between(
        greatest("entered_at", "order_date"), least("exited_at", "shipped_at")
    )
    id_cols = ["order_id", "team", "overdue"]
    per_order = stash(
        lookup_join(
            stash(
                completed_steps.select("order_id", "stage", "entered_at", "exited_at")
            ),
            shipped,
            "order_id",
        )
        .filter(clipped_dwell > 0)
        .groupBy(*id_cols)
        .agg(
            *(
                F.sum(when(col("stage") == stage, clipped_dwell)).alias(stage)
                for stage in WAREHOUSE_STAGES
            )
        )
    )
    return per_order.unpivot(id_cols, list(WAREHOUSE_STAGES), "stage", "dwell").filter(
        "dwell IS NOT NULL"
    )


def _compute_team_and_peer_medians(dwell_times: DataFrame) -> DataFrame:
    """Compute the median dwell time per stage for each team (``own``) and for all other teams pooled (``peers``).

    Supports any number of teams. Only rows in buckets that can contain a median are sorted. Rows pruned above and
    below that range offset each other, and a net excess above it shifts the median rank as if the group were that
    much larger.

    The overall rank of the k-th peer value is k plus the number of the team's own values that precede it.
    """
    columns = [*_GROUP_KEYS, "dwell"]
    buckets = stash(_find_median_buckets(dwell_times))
    candidates = stash(
        lookup_join(dwell_times, buckets, _GROUP_KEYS)
        .filter(f"{_DWELL_BUCKET_SQL} BETWEEN low AND high")
        .select("order_id", *columns)
    )
    stage_ranks = in_order(
        candidates, ["stage"], ["dwell", "order_id"], rank=RowNumber(), size=GroupSize()
    )
    ranked = stash(stage_ranks.select(*columns, "rank", "size"))
    medians = (
        lookup_join(
            in_order(
                ranked,
                _GROUP_KEYS,
                ["rank"],
                own_rank=RowNumber(),
                own_size=GroupSize(),
            ),
            buckets,
            _GROUP_KEYS,
        )
        .withColumns(
            {"size": expr("size + excess"), "own_size": expr("own_size + own_excess")}
        )
        .withColumn("middle", expr("(size - own_size + 1) div 2"))
        .groupBy(*_GROUP_KEYS)
        .agg(
            value_at_percent("dwell", "own_rank", "own_size", 50).alias("own"),
            expr("max(middle) + count_if(rank - own_rank < middle) AS rank"),
        )
    )
    return medians.join(
        ranked.selectExpr("stage", "rank", "dwell AS peers"), ["stage", "rank"], "left"
    ).drop("rank")


def _find_median_buckets(dwell_times: DataFrame) -> DataFrame:
    """Return, per team and stage, the bucket range ``low`` to ``high`` that contains all of the stage's medians.

    The pooled median of any set of teams lies between their smallest and largest individual medians. ``own_excess``
    is the team's row count above the range minus its row count below it; ``excess`` is the sum over all teams.
    """
    window = Window.partitionBy(*_GROUP_KEYS)
    histogram = stash(
        dwell_times.groupBy(*_GROUP_KEYS, expr(f"{_DWELL_BUCKET_SQL} AS band"))
        .count()
        .withColumns(
            {
                "own_rank": F.sum("count").over(window.orderBy("band")),
                "own_size": F.sum("count").over(window),
            }
        )
    )
    has_median = "2 * (own_rank - count) < own_size AND own_size <= 2 * own_rank"
    bounds = (
        histogram.filter(has_median)
        .groupBy("stage")
        .agg(expr("min(band) AS low"), expr("max(band) AS high"))
    )
    return (
        histogram.join(broadcast(bounds), "stage")
        .groupBy(*_GROUP_KEYS, "low", "high")
        .agg(
            expr(
                "sum(CASE WHEN band > high THEN count WHEN band < low THEN -count ELSE 0 END) AS own_excess"
            )
        )
        .withColumn("excess", F.sum("own_excess").over(Window.partitionBy("stage")))
    )
