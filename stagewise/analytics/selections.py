"""Dashboard filters: select orders by region, priority, team and date range.

An omitted list or date bound applies no filter, an empty list matches nothing, and a null value never
matches a filter on its column.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from stagewise.functions.times import next_midnight, moment
from stagewise.operators.skew import estimate_size_bytes, lookup_join

# Fact column -> the selection field that lists its allowed values.
FILTER_LIST_COLUMNS = {
    "region": "regions",
    "priority": "priorities",
    "fulfillment_team": "teams",
}
MAX_BROADCAST_VIEW_BYTES = 1 << 20


@dataclass(frozen=True)
class Selection:
    """The selected dashboard filter values. Both date bounds are inclusive."""

    regions: Sequence[str] | None = None
    priorities: Sequence[str] | None = None
    teams: Sequence[str] | None = None
    date_from: date | None = None
    date_to: date | None = None

    def apply(self, fact: DataFrame) -> DataFrame:
        """Return the matching orders. Columns are not cast, so every predicate is pushed down to the Parquet scan."""
        for col_name, values in zip(
            FILTER_LIST_COLUMNS,
            (self.regions, self.priorities, self.teams),
            strict=True,
        ):
            if values is not None:
                fact = fact.filter(col(col_name).isin(*values))
        if self.date_from is not None:
            fact = fact.filter(col("order_date") >= moment(self.date_from))
        if self.date_to is not None:
            fact = fact.filter(col("order_date") < next_midnight(lit(self.date_to)))
        return fact


def apply_views(df: DataFrame, views: DataFrame) -> DataFrame:
    """Return each row of ``df`` once per matching saved view, with ``view_id`` as the first column.

    Each view gets one join key per selected region, or a wildcard key if it has no region filter. Each
    row joins on its own region and the wildcard, so the remaining filters run only on candidate views.
    """
    keyed_views = views.selectExpr(
        "* EXCEPT (regions)",
        "explode(coalesce(transform(array_distinct(regions), r -> '=' || r), array('*'))) AS region_key",
    )
    keyed_df = df.selectExpr("*", "explode(array('=' || region, '*')) AS region_key")
    can_broadcast = estimate_size_bytes(views) <= MAX_BROADCAST_VIEW_BYTES
    joined = (
        keyed_df.join(broadcast(keyed_views), "region_key")
        if can_broadcast
        else lookup_join(keyed_df, keyed_views, "region_key")
    )
    filtered = joined.filter(
        """(priorities IS NULL OR array_contains(priorities, priority))
        AND (teams IS NULL OR array_contains(teams, fulfillment_team))
        AND (date_from IS NULL OR date(order_date) >= date_from)
        AND (date_to IS NULL OR date(order_date) <= date_to)"""
    )
    return filtered.select("view_id", *df.columns)
