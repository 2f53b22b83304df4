"""Datasets for the management report: headline KPIs, four charts and order-level records.

The input fact table may name its SLA status column either ``sla_stage`` or ``sla_status``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)

from stagewise.domain import (
    BREACHED,
    CATEGORIES,
    ON_TIME,
    PRIORITIES,
    REGIONS,
    TEAMS,
    WORKING_STAGES,
)
from stagewise.functions.columns import alias_columns
from stagewise.functions.labels import pack_labels, unpack_labels
from stagewise.functions.rounding import (
    mean_hours,
    round_to_tenth,
    rounded_mean_hours,
    rounded_percent,
    to_hundredths,
)
from stagewise.functions.times import micros_between, utc_now_iso
from stagewise.operators.fact import with_sla_status
from stagewise.operators.ordering import sort_with_position, with_position
from stagewise.sources.scratch import stash

FILTER_CHOICES = {
    "regions": REGIONS,
    "priorities": PRIORITIES,
    "teams": TEAMS,
    "categories": CATEGORIES,
}

_CELL_DIMENSIONS = ("team", "date", "priority", "category")
_RECORD_LABELS = {
    "region": REGIONS,
    "team": TEAMS,
    "priority": PRIORITIES,
    "sla_status": (ON_TIME, BREACHED),
    "bottleneck_stage": WORKING_STAGES,
}


def count_verdict(status: str) -> Column:
    """Return an aggregate expression that counts orders whose ``sla_status`` equals ``status``."""
    return count_if(col("sla_status") == status)


def sum_and_count(hours_col: str) -> tuple[Column, Column]:
    """Return aggregate expressions for a two-decimal column's exact sum, in hundredths, and non-null count."""
    hundredths = to_hundredths(hours_col)
    return F.sum(hundredths), count(hundredths)


def kpis(fact: DataFrame) -> DataFrame:
    """Return the headline KPIs as one row. The on-time rate excludes orders with a null SLA status."""
    return _aggregate_kpis(_to_cells(fact))


def team_ship_time(fact: DataFrame) -> DataFrame:
    """Rank teams by mean time to ship, slowest first. Ranking uses the unrounded mean."""
    return _team_ship_time(_to_cells(fact))


def daily_volume(fact: DataFrame) -> DataFrame:
    """Count orders per calendar day, in date order. Days without orders are omitted."""
    return _daily_volume(_to_cells(fact))


def sla_by_priority(fact: DataFrame) -> DataFrame:
    """Count on-time and breached orders by priority. Always returns one row per known priority."""
    return _sla_by_priority(_to_cells(fact))


def category_counts(fact: DataFrame) -> DataFrame:
    """Rank product categories by order count, largest first."""
    return _category_counts(_to_cells(fact))


def build_order_records(fact: DataFrame) -> DataFrame:
    """Return all orders with the front end's field names, numbered and sorted newest first."""
    records = with_sla_status(fact).select(
        "order_id",
        col("buyer_name").alias("buyer"),
        "region",
        col("fulfillment_team").alias("team"),
        "priority",
        round_to_tenth("time_to_ship_hours").alias("ship_time_hrs"),
        "sla_status",
        "bottleneck_stage",
        "was_backordered",
        isnull("order_date").alias("undated"),
        micros_between("order_date", expr("timestamp_ntz'1970-01-01'")).alias("age"),
    )
    numbered = sort_with_position(
        pack_labels(records, _RECORD_LABELS), ["undated", "age", "order_id"]
    )
    return unpack_labels(numbered, _RECORD_LABELS).select(
        "position", *records.drop("undated", "age").columns
    )


def build_report_summary(fact: DataFrame, generated_at: str | None = None) -> DataFrame:
    """Build the report, excluding order records, as one nested row: meta, kpis, charts and filters.

    The fact table is scanned once and pre-aggregated by team, day, priority and category. All metrics are
    derived from that aggregate.
    """
    orders = _to_cells(fact)
    cells = stash(
        orders.groupBy(*_CELL_DIMENSIONS).agg(
            *(
                F.sum(name).alias(name)
                for name in orders.drop(*_CELL_DIMENSIONS).columns
            )
        )
    )
    charts = {
        "team_ship_time": _collect_chart_rows(_team_ship_time(cells)),
        "daily_volume": _collect_chart_rows(
            _daily_volume(cells).withColumn("date", expr("string(date)"))
        ),
        "sla_by_priority": _collect_chart_rows(_sla_by_priority(cells)),
        "orders_by_category": _collect_chart_rows(_category_counts(cells)),
    }
    meta = {
        "generated_at": utc_now_iso() if generated_at is None else lit(generated_at),
        "total_orders": col("total_orders"),
        "date_range": expr(
            "struct(string(date_from) AS `from`, string(date_to) AS `to`)"
        ),
    }
    filters = {name: lit(list(choices)) for name, choices in FILTER_CHOICES.items()}
    return _aggregate_kpis(cells).select(
        struct(*alias_columns(meta)).alias("meta"),
        struct(
            "total_orders", "on_time_rate", "backorder_rate", "avg_cycle_time_hrs"
        ).alias("kpis"),
        struct(*alias_columns(charts)).alias("charts"),
        struct(*alias_columns(filters)).alias("filters"),
    )


def _to_cells(fact: DataFrame) -> DataFrame:
    """Project each order to the ``_CELL_DIMENSIONS`` columns and additive measures, without aggregating."""
    ship_time = to_hundredths("time_to_ship_hours")
    cycle_time = to_hundredths("time_to_deliver_hours")
    with_durations = with_sla_status(fact).withColumns(
        {"ship_time": ship_time, "cycle_time": cycle_time}
    )
    return with_durations.selectExpr(
        "fulfillment_team AS team",
        "date(order_date) AS date",
        "priority",
        "product_category AS category",
        "1 AS orders",
        "nvl2(sla_status, 1, 0) AS judged",
        f"if(sla_status = '{ON_TIME}', 1, 0) AS on_time",
        f"if(sla_status = '{BREACHED}', 1, 0) AS breached",
        "was_backordered AS backordered",
        "ship_time",
        "nvl2(ship_time, 1, 0) AS shipped",
        "cycle_time",
        "nvl2(cycle_time, 1, 0) AS delivered",
    )


def _aggregate_kpis(cells: DataFrame) -> DataFrame:
    return cells.agg(
        expr("zeroifnull(sum(orders)) AS total_orders"),
        expr("min(date) AS date_from"),
        expr("max(date) AS date_to"),
        rounded_percent(F.sum("on_time"), F.sum("judged")).alias("on_time_rate"),
        rounded_percent(F.sum("backordered"), F.sum("orders")).alias("backorder_rate"),
        rounded_mean_hours(F.sum("cycle_time"), F.sum("delivered")).alias(
            "avg_cycle_time_hrs"
        ),
    )


def _team_ship_time(cells: DataFrame) -> DataFrame:
    ship_totals = F.sum("ship_time"), F.sum("shipped")
    mean_exprs = rounded_mean_hours(*ship_totals).alias("avg_hours"), mean_hours(
        *ship_totals
    ).alias("mean")
    team_averages = cells.filter("team IS NOT NULL").groupBy("team").agg(*mean_exprs)
    return with_position(team_averages, desc_nulls_last("mean"), "team").drop("mean")


def _daily_volume(cells: DataFrame) -> DataFrame:
    return with_position(
        cells.filter("date IS NOT NULL")
        .groupBy("date")
        .agg(F.sum("orders").alias("orders")),
        "date",
    )


def _sla_by_priority(cells: DataFrame) -> DataFrame:
    priority_structs = [
        expr(f"""struct(
                '{priority}' AS priority,
                zeroifnull(sum(if(priority = '{priority}', on_time, 0))) AS on_time,
                zeroifnull(sum(if(priority = '{priority}', breached, 0))) AS breached,
                {position} AS position)""")
        for position, priority in enumerate(PRIORITIES, start=1)
    ]
    return cells.agg(array(*priority_structs).alias("tiers")).select(inline("tiers"))


def _category_counts(cells: DataFrame) -> DataFrame:
    categories = (
        cells.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(F.sum("orders").alias("count"))
    )
    return with_position(categories, desc("count"), "category")


def _collect_chart_rows(chart: DataFrame) -> Column:
    """Return a scalar subquery that collects a chart's rows into an array ordered by position.

    The array has one element per team, day, priority or category.
    """
    point = struct(*chart.drop("position").columns).alias("point")
    return chart.agg(
        sort_array(collect_list(struct("position", point)))["point"]
    ).scalar()
