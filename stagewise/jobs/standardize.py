"""Write clean copies of the raw tables, with spelling variants such as ``team c`` mapped to their standard values.

A value is *corrected* if it differs from a standard value only by surrounding spaces, ASCII case, or an ``&amp;``.
Other nonstandard values are *unknown* and left for manual review. There is no fuzzy matching, and no row is dropped.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    map_from_arrays,
    replace,
    struct,
    translate,
    trim,
    try_element_at,
    when,
)

from stagewise.domain import CATEGORIES, KNOWN_STAGES, PRIORITIES, REGIONS, TEAMS
from stagewise.operators.fact import build_order_outcomes
from stagewise.sources.parallel import side_by_side
from stagewise.sources.warehouse import Warehouse

CLEAN_ORDERS_TABLE = "clean_orders"
CLEAN_LOGS_TABLE = "clean_logs"
NONSTANDARD_VALUES_TABLE = "stray_values"

STANDARD_VALUES = {
    "region": REGIONS,
    "priority": PRIORITIES,
    "fulfillment_team": TEAMS,
    "product_category": CATEGORIES,
    "stage": KNOWN_STAGES,
}


@dataclass(frozen=True)
class StandardizationResult:
    """The clean tables, plus ``strays``: each nonstandard value's column, ``correction`` (if any) and row count."""

    orders: DataFrame
    logs: DataFrame
    strays: DataFrame


def with_standard_spellings(df: DataFrame) -> DataFrame:
    """Replace every correctable value in an orders or logs DataFrame with its standard spelling."""
    return df.withColumns(
        {
            name: coalesce(_to_standard_value(name), name)
            for name in _get_checked_columns(df)
        }
    )


def standardize(
    warehouse: Warehouse, orders: DataFrame, logs: DataFrame
) -> StandardizationResult:
    """Overwrite both clean tables and the nonstandard values table, publishing all three together."""
    nonstandard_counts = (
        _find_nonstandard_values(orders, logs)
        .groupBy("column", "value", "correction")
        .agg(count("*").alias("rows"))
    )
    with warehouse.publishing() as staging:
        written_dfs = side_by_side(
            warehouse.spark,
            lambda: staging.replace(
                CLEAN_ORDERS_TABLE, with_standard_spellings(orders)
            ).rows,
            lambda: staging.replace(
                CLEAN_LOGS_TABLE, with_standard_spellings(logs)
            ).rows,
            lambda: staging.replace(NONSTANDARD_VALUES_TABLE, nonstandard_counts).rows,
        )
    return StandardizationResult(*written_dfs)


def compute_standardization_impact(
    orders: DataFrame, logs: DataFrame, clean: StandardizationResult
) -> DataFrame:
    """Per clean order, count nonstandard values in it and its logs, and show its SLA outcome before and after cleaning."""
    count_exprs = {
        "corrected_values": "count(correction)",
        "unknown_values": "count_if(correction IS NULL)",
    }
    nonstandard_counts = (
        _find_nonstandard_values(orders, logs)
        .groupBy("order_id")
        .agg(*(expr(sql).alias(name) for name, sql in count_exprs.items()))
    )
    before = build_order_outcomes(orders, logs).selectExpr(
        "order_id", "sla_stage AS old_sla_stage"
    )
    after = build_order_outcomes(clean.orders, clean.logs).selectExpr(
        "order_id", "sla_stage AS new_sla_stage"
    )
    dimensions = clean.orders.select("order_id", *_get_checked_columns(orders))
    orders_with_counts = dimensions.join(nonstandard_counts, "order_id", "left").fillna(
        0, list(count_exprs)
    )
    return orders_with_counts.join(before, "order_id", "left").join(
        after, "order_id", "left"
    )


def _get_checked_columns(df: DataFrame) -> Sequence[str]:
    return [name for name in STANDARD_VALUES if name in df.columns]


def _to_standard_value(name: str) -> Column:
    """Map a column's value to the matching standard value, or null if there is no match."""
    values = STANDARD_VALUES[name]
    normalized = replace(trim(name), lit("&amp;"), lit("&"))
    lowercase_lookup = map_from_arrays(
        lit([value.lower() for value in values]), lit(list(values))
    )
    corrected = try_element_at(
        lowercase_lookup,
        translate(normalized, string.ascii_uppercase, string.ascii_lowercase),
    )
    return when(col(name).isin(*values), col(name)).otherwise(corrected)


def _find_nonstandard_values(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row per occurrence of a non-null, nonstandard value."""

    def build_entry(name: str) -> Column:
        entry = struct(
            lit(name).alias("column"),
            col(name).alias("value"),
            _to_standard_value(name).alias("correction"),
        )
        return when(~col(name).isin(*STANDARD_VALUES[name]), entry)

    def select_nonstandard(df: DataFrame) -> DataFrame:
        return df.select(
            "order_id",
            inline(array_compact(array(*map(build_entry, _get_checked_columns(df))))),
        )

    return select_nonstandard(orders).union(select_nonstandard(logs))
