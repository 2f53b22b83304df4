"""Datasets for the operations dashboard: KPI tiles, four charts, order detail and filter options."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    create_map,
    expr,
    lit,
    when,
)

from stagewise.analytics.report import sum_and_count
from stagewise.analytics.selections import FILTER_LIST_COLUMNS, Selection, apply_views
from stagewise.domain import ON_TIME, PRIORITIES
from stagewise.functions.columns import alias_columns, ordinal_sort_key
from stagewise.functions.rounding import mean_hours, percent, to_hundredths
from stagewise.functions.text import format_count, format_mean_hours, format_percent
from stagewise.functions.times import to_calendar_day
from stagewise.operators.fact import with_sla_status
from stagewise.operators.ordering import with_position
from stagewise.sources.warehouse import FACT_TABLE, Warehouse

log = logging.getLogger(__name__)

# Detail column name -> display label.
DETAIL_LABELS = {
    "order_id": "Order",
    "buyer_name": "Buyer",
    "region": "Region",
    "fulfillment_team": "Team",
    "priority": "Priority",
    "time_to_ship_hours": "Ship Time (h)",
    "sla_status": "SLA",
    "bottleneck_stage": "Bottleneck",
    "was_backordered": "Backordered",
}
EMPTY_FACT_NOTICE = (
    "The fact table holds no orders. Run the refresh before opening the dashboard."
)


class Dashboard:
    """Dashboard panels for one filter selection. Each panel is a lazy DataFrame.

    If the fact table includes cancelled orders, they count towards volumes and backorders but are
    excluded from SLA and duration metrics.
    """

    view_keys: Sequence[str] = ()

    def __init__(self, fact: DataFrame, selection: Selection | None = None):
        if "was_cancelled" not in fact.columns:
            fact = fact.withColumn("was_cancelled", lit(0))
        self.fact = with_sla_status(fact)
        self.selection = selection or Selection()

    def kpis(self) -> DataFrame:
        """Return the order counts, KPI values and display labels for the selection."""
        cycle_time = when(
            expr("was_cancelled = 0"), to_hundredths("time_to_deliver_hours")
        )
        measures = {
            "selected_orders": count("*"),
            "active_orders": expr("count_if(was_cancelled = 0)"),
            "cancelled_orders": expr("count_if(was_cancelled = 1)"),
            "on_time": expr(
                f"count_if(was_cancelled = 0 AND sla_status = '{ON_TIME}')"
            ),
            "backordered": F.sum("was_backordered"),
            "cycle": F.sum(cycle_time),
            "delivered": count(cycle_time),
        }
        return self._add_up(self.fact, [], **measures).select(
            *self.view_keys,
            self.fact.agg(count("*")).scalar().alias("total_orders"),
            "selected_orders",
            "active_orders",
            "cancelled_orders",
            percent("on_time", "active_orders").alias("on_time_rate"),
            percent("backordered", "selected_orders").alias("backorder_rate"),
            mean_hours("cycle", "delivered").alias("avg_cycle_time_hrs"),
            format_count("selected_orders").alias("orders_label"),
            format_percent("on_time", "active_orders").alias("on_time_label"),
            format_percent("backordered", "selected_orders").alias("backorder_label"),
            format_mean_hours("cycle", "delivered").alias("cycle_label"),
        )

    def team_ship_time(self) -> DataFrame:
        """Rank teams by mean time to ship, fastest first."""
        ship_time_sum, shipped_count = sum_and_count("time_to_ship_hours")
        orders = self.fact.filter("was_cancelled = 0 AND fulfillment_team IS NOT NULL")
        team_averages = self._add_up(
            orders, ["fulfillment_team"], total=ship_time_sum, shipped=shipped_count
        ).select(
            *self.view_keys,
            col("fulfillment_team").alias("team"),
            mean_hours("total", "shipped").alias("avg_hours"),
        )
        return with_position(
            team_averages, asc_nulls_last("avg_hours"), "team", by=self.view_keys
        )

    def daily_volume(self) -> DataFrame:
        """Count orders per calendar day."""
        orders = self.fact.filter("order_date IS NOT NULL").withColumn(
            "date", to_calendar_day("order_date")
        )
        return self._add_up(orders, ["date"], orders=count("*"))

    def sla_counts(self) -> DataFrame:
        """Count orders per priority and SLA status. ``priority_rank`` sorts the known priorities first."""
        orders = self.fact.filter(
            "was_cancelled = 0 AND priority IS NOT NULL AND sla_status IS NOT NULL"
        )
        counts = self._add_up(orders, ["priority", "sla_status"], count=count("*"))
        return counts.withColumn(
            "priority_rank", ordinal_sort_key("priority", PRIORITIES) + 1
        )

    def category_share(self) -> DataFrame:
        """Return the order count and percentage per product category, excluding null categories."""
        orders = self.fact.filter("product_category IS NOT NULL").withColumnRenamed(
            "product_category", "category"
        )
        counts = self._add_up(orders, ["category"], count=count("*"))
        return counts.withColumn(
            "pct",
            percent("count", F.sum("count").over(Window.partitionBy(*self.view_keys))),
        )

    def detail(self, labelled: bool = False) -> DataFrame:
        """Return the selected orders with their column names for export, or display labels if ``labelled``."""
        orders = self._select(self.fact).select(*self.view_keys, *DETAIL_LABELS)
        return orders.withColumnsRenamed(DETAIL_LABELS) if labelled else orders

    def panels(self) -> dict[str, DataFrame]:
        """Return all dashboard panels, keyed by name."""
        return {
            "kpis": self.kpis(),
            "team_ship_time": self.team_ship_time(),
            "daily_volume": self.daily_volume(),
            "sla_counts": self.sla_counts(),
            "category_share": self.category_share(),
            "detail": self.detail(labelled=True),
        }

    def _select(self, rows: DataFrame) -> DataFrame:
        return self.selection.apply(rows)

    def _add_up(
        self, rows: DataFrame, by: Sequence[str], **additive_aggs: Column
    ) -> DataFrame:
        return self._select(rows).groupBy(*by).agg(*alias_columns(additive_aggs))


class SavedViewsDashboard(Dashboard):
    """Dashboard panels for all saved views at once, keyed by ``view_id``.

    Orders are pre-aggregated by the filter dimensions (region, priority, team and day) before being joined
    to the views, so the fact table is scanned once per panel regardless of the number of views.
    """

    view_keys = ("view_id",)

    def __init__(self, fact: DataFrame, views: DataFrame):
        super().__init__(fact)
        self.views = views

    def _select(self, rows: DataFrame) -> DataFrame:
        return apply_views(rows, self.views)

    def _add_up(
        self, rows: DataFrame, by: Sequence[str], **additive_aggs: Column
    ) -> DataFrame:
        group_keys = [
            *dict.fromkeys([*FILTER_LIST_COLUMNS, *by]),
            to_calendar_day("order_date").alias("order_date"),
        ]
        cells = rows.groupBy(*group_keys).agg(*alias_columns(additive_aggs))
        totals = (
            self._select(cells)
            .groupBy("view_id", *by)
            .agg(*(F.sum(name).alias(name) for name in additive_aggs))
        )
        if by:
            return totals
        # Match global aggregate semantics: a view with no matching orders still produces one row.
        return (
            self.views.select("view_id")
            .join(totals, "view_id", "left")
            .fillna(0, list(additive_aggs))
        )


def open_dashboard(
    warehouse: Warehouse, selection: Selection | DataFrame | None = None
) -> Dashboard:
    """Create a dashboard from the stored fact table, for one filter selection or a table of saved views.

    Logs a warning if the fact table is empty.
    """
    fact = warehouse.read(FACT_TABLE)
    if fact.isEmpty():
        log.warning(EMPTY_FACT_NOTICE)
    if isinstance(selection, DataFrame):
        return SavedViewsDashboard(fact, selection)
    return Dashboard(fact, selection)


def get_filter_options(fact: DataFrame) -> DataFrame:
    """Return each filter's options in display order, plus the earliest and latest order dates."""
    distinct_values = (
        fact.selectExpr(
            "stack(2, 'region', region, 'team', fulfillment_team) AS (dimension, value)"
        )
        .filter("value IS NOT NULL")
        .distinct()
    )
    options_by_dimension = create_map(
        lit("priority"),
        lit(list(PRIORITIES)),
        lit("date"),
        expr(
            "array_compact(array(string(date(min(order_date))), string(date(max(order_date)))))"
        ),
    )
    ordered_options = (
        fact.agg(options_by_dimension.alias("lists"))
        .selectExpr("explode(lists) AS (dimension, choices)")
        .selectExpr("dimension", "posexplode(choices) AS (index, value)")
        .selectExpr("dimension", "index + 1 AS position", "value")
    )
    return ordered_options.unionByName(
        with_position(distinct_values, "value", by=["dimension"])
    )
