"""Sigma clipping: compute each group's mean and standard deviation after iteratively removing outliers.

A naive implementation scans the table once per iteration, and a skewed group needs a dozen or more.
Instead, each pass aggregates every group into a histogram and runs all iterations on its bins.
The result is exact unless a clipping bound falls inside a bin; such bins are split for the next pass. Two passes
usually suffice, and histogram size depends on the range of the values, not on the row count.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, var_pop
from pyspark.sql.types import ArrayType

from stagewise.operators.skew import lookup_join
from stagewise.schemas import DOUBLE, INT, LONG, select_fields, build_schema
from stagewise.sources.scratch import stash_measured

# Bin widths from the coarsest down to single values. In microseconds, the first is roughly a quarter of an hour.
BIN_WIDTHS = (1_000_000_000, 1_000_000, 1_000, 1)

# Floating-point tolerance: widens the bounds negligibly so that a value exactly on a bound is kept.
_TOLERANCE_FACTOR = 1 + 1e-12
_NEARBY_BINS = 3


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Per group, drop integer values more than ``sigmas`` standard deviations from the mean until convergence.

    Returns the input count (``values``), the retained count (``kept``), the number of iterations that dropped values
    (``removals``), and the final ``mean`` and population standard ``deviation``. Keys must not be null.
    """
    stats_schema = build_schema(
        values=LONG,
        kept=LONG,
        removals=INT,
        mean=DOUBLE,
        deviation=DOUBLE,
        split=ArrayType(LONG),
    )
    schema = build_schema(select_fields(df.schema, *keys), stats_schema)
    df = df.select(*keys, col(value_col).alias("_value")).where("_value IS NOT NULL")
    pending_df = df.withColumn("split", array().cast("array<bigint>"))
    exact_results = []
    while True:
        clipped_df, metrics = stash_measured(
            _build_histogram(pending_df, keys)
            .groupBy(*keys)
            .applyInPandas(_make_clip_function(sigmas), schema),
            inexact=F.count("split"),
        )
        exact_results.append(clipped_df.where("split IS NULL").drop("split"))
        if not metrics["inexact"]:
            return reduce(DataFrame.unionByName, exact_results)
        pending_df = lookup_join(
            df, clipped_df.where("split IS NOT NULL").select(*keys, "split"), keys
        )


def _build_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group into bins. ``split`` lists the bins to refine, each encoded as its start plus its level."""
    when_clauses = [
        f"WHEN array_contains(split, _value - pmod(_value, {width}) + {level}) THEN {BIN_WIDTHS[level + 1]}"
        for level, width in enumerate(BIN_WIDTHS[:-1])
    ]
    return (
        df.withColumn(
            "width",
            expr(f"CASE {' '.join(reversed(when_clauses))} ELSE {BIN_WIDTHS[0]} END"),
        )
        .groupBy(*keys, "width", expr("_value - pmod(_value, width) AS start"))
        .agg(
            F.count("*").alias("count"),
            avg("_value").alias("mean"),
            var_pop("_value").alias("variance"),
            F.min("_value").alias("low"),
            F.max("_value").alias("high"),
        )
    )


def _make_clip_function(sigmas: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Build the clipping function as a closure, which is pickled by value, so executors do not need this package."""

    def clip_group(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        width, count, variance, bin_min, bin_max = (
            bins[name].to_numpy()
            for name in ("width", "count", "variance", "low", "high")
        )
        bin_mean = bins["mean"].to_numpy().clip(bin_min, bin_max)
        inliers = np.ones(len(bins), dtype=bool)
        near_bound = np.zeros(len(bins), dtype=bool)
        iterations, is_exact = 0, True
        while True:
            mean = np.average(bin_mean[inliers], weights=count[inliers]).clip(
                bin_min[inliers].min(), bin_max[inliers].max()
            )
            stddev = np.sqrt(
                np.average(
                    (variance + (bin_mean - mean) ** 2)[inliers], weights=count[inliers]
                )
            )
            threshold = sigmas * stddev * _TOLERANCE_FACTOR
            all_inside = (bin_min >= mean - threshold) & (bin_max <= mean + threshold)
            all_outside = (bin_max < mean - threshold) | (bin_min > mean + threshold)
            is_exact &= bool((all_inside | all_outside)[inliers].all())
            excess = np.abs(bin_mean - mean) - threshold
            near_bound |= np.abs(excess) / width <= _NEARBY_BINS
            if not (inliers & (excess > 0)).any():
                break
            inliers &= excess <= 0
            iterations += 1

        bins_to_split = set()
        for level, level_width in enumerate(BIN_WIDTHS[:-1]):
            selected_mins = bin_min[
                (width < level_width)
                | (near_bound & (width == level_width) & (bin_min < bin_max))
            ]
            bins_to_split.update(
                (selected_mins - selected_mins % level_width + level).tolist()
            )
        stats = [
            count.sum(),
            count[inliers].sum(),
            iterations,
            mean,
            stddev,
            None if is_exact else sorted(bins_to_split),
        ]
        return pd.DataFrame([[*key, *stats]])

    return clip_group
