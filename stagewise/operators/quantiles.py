"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, isnotnull

from stagewise.operators.ordering import RunningSum, GroupSum, in_order
from stagewise.sources.scratch import stash


def value_at_percent(
    value_col: str, rank_col: str, size_col: str, percentile: int
) -> Column:
    """Return an aggregate for the smallest value whose rank is at least ``percentile`` percent of the group size."""
    return expr(
        f"min(`{value_col}`) FILTER (WHERE 100 * `{rank_col}` >= {percentile} * `{size_col}`)"
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles per group using the nearest-rank method, without interpolation.

    Spark's exact ``percentile`` holds a group's distinct values in the memory of one task. This counts
    each value and computes cumulative counts with a distributed sort instead. ``df`` is read once.
    """
    counts_df = stash(
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
    )
    ranked_df = in_order(
        counts_df,
        keys,
        [value_col],
        _position=RunningSum("_count"),
        _size=GroupSum("_count"),
    )
    return ranked_df.groupBy(*keys).agg(
        *(
            value_at_percent(value_col, "_position", "_size", percentile).alias(name)
            for name, percentile in percentiles.items()
        )
    )
