"""Hot key detection and salted joins for skewed data.

A standing order can account for a third of the log, and one buyer for a third of the orders. A single
bounded sample identifies the hot keys and the boundaries that split each into slices of similar size.
The sample only affects how work is distributed, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    rand,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from stagewise.functions.columns import to_sql_literals

ROWS_PER_TASK = 1_000_000
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 8
MAX_SLICES = 32_768
MAX_SAMPLE_ROWS = 2 * MAX_SLICES * SAMPLES_PER_SLICE
MAX_SAMPLE_RATE = 1 / 32

# Up to this size every group fits in a single task, so sample accuracy does not matter.
_SMALL_INPUT_BYTES = 64 << 20
_ESTIMATED_ROW_BYTES = 24

_LOSSLESS_JSON_OPTIONS = """map(
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX')"""


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for stored tables, an upper bound after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@dataclass(frozen=True)
class SliceBoundaries:
    """A table's hot keys and the boundary rows at which their slices begin.

    ``points`` holds actual rows of the table, in ascending order, as JSON objects of their key and sort columns.
    ``row_count`` is the table's row count, estimated from the sample.
    """

    keys: Sequence[str]
    hot_hashes: Sequence[int]
    points: Sequence[str]
    point_type: StructType
    row_count: int

    @property
    def repeats(self) -> int:
        """The number of duplicate boundaries, i.e. slices left empty by ties in the sort order."""
        return len(self.points) - len(set(self.points))

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        if not self.hot_hashes:
            return lit(False)
        return expr(
            f"{_group_hash(self.keys)} IN ({', '.join(f'{h}L' for h in self.hot_hashes)})"
        )

    def constant(self, start: int = 0, step: int = 1) -> str:
        """Return SQL for ``points[start::step]`` as an array of structs, parsed once during planning."""
        points_json = f"[{','.join(self.points[start::step])}]"
        return f"from_json({to_sql_literals(points_json, ArrayType(self.point_type).json())}, {_LOSSLESS_JSON_OPTIONS})"


def find_cuts(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> SliceBoundaries:
    """Sample ``rows`` to find slice boundaries along ``order`` for every group larger than two slices."""
    sort_keys_df = rows.select(*keys, *order)
    num_slices = _get_slice_count(rows)
    sample, row_count = _collect_sorted_sample(
        sort_keys_df, keys, num_slices * SAMPLES_PER_SLICE
    )
    if (
        order
        and (required_slices := min(2 * estimate_task_count(row_count), MAX_SLICES))
        > num_slices
    ):
        # Too few shuffle partitions for this table: two slices would exceed what one task should sort.
        num_slices = required_slices
        sample, row_count = _collect_sorted_sample(
            sort_keys_df, keys, num_slices * SAMPLES_PER_SLICE
        )
    step = max(SAMPLES_PER_SLICE, len(sample) // num_slices)
    hot_hashes, boundary_points = [], []
    for group_hash, group_rows in groupby(sample, key=lambda row: row.group_hash):
        sampled_points = [row.point for row in group_rows]
        if len(sampled_points) > 2 * step:
            hot_hashes.append(group_hash)
            boundary_points += sampled_points[step::step]
    return SliceBoundaries(
        keys, hot_hashes, boundary_points, sort_keys_df.schema, row_count
    )


def estimate_task_count(row_count: int) -> int:
    """Estimate the number of tasks needed to sort or group ``row_count`` rows in bounded memory.

    Spark sizes tasks by compressed bytes, which can put millions of narrow, repetitive rows in each task.
    """
    return min(ceil(row_count / ROWS_PER_TASK), MAX_SLICES)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with one row per key (inner, left, semi or anti).

    A table within the session's broadcast threshold is left for Spark to broadcast. Above the threshold,
    hot keys are salted by input partition ID, which is stable across task retries, and only the
    lookup rows for hot keys are replicated across the salt values.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if (
        estimate_size_bytes(table)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return rows.join(table, keys, how)
    is_hot = find_cuts(rows, keys).is_hot()
    num_salts = _get_slice_count(rows)
    salted_df = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _get_slice_count(rows: DataFrame) -> int:
    """Return the slice count, with several per shuffle partition to keep hash partitioning balanced."""
    return min(
        SLICES_PER_PARTITION * rows.sparkSession._jconf.numShufflePartitions(),
        MAX_SLICES,
    )


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"


def _collect_sorted_sample(
    df: DataFrame, keys: Sequence[str], target_size: int
) -> tuple[list[Row], int]:
    """Collect a sorted sample and return it with the estimated row count of the input.

    Samples in one pass, at a rate derived from the size estimate. Falls back to an exact count and
    resamples only when a large table yields too few rows.
    """
    size_bytes = estimate_size_bytes(df)
    is_large = size_bytes > _SMALL_INPUT_BYTES

    def collect_sample(row_count: int) -> tuple[list[Row], int]:
        rate = min(MAX_SAMPLE_RATE, target_size / max(row_count, 1))
        sample_df = df.sample(fraction=rate, seed=1)
        # Shuffling the sample to one partition is far cheaper than merging a sorted run from every input task.
        limited_df = (
            (sample_df.repartition(1) if is_large else sample_df)
            .orderBy(rand(2))
            .limit(MAX_SAMPLE_ROWS)
        )
        sampled_rows = (
            limited_df.sortWithinPartitions(*df.columns)
            .selectExpr(
                f"{_group_hash(keys)} AS group_hash",
                f"to_json(struct(*), {_LOSSLESS_JSON_OPTIONS}) AS point",
            )
            .collect()
        )
        return sampled_rows, round(len(sampled_rows) / rate) if sampled_rows else 0

    initial_sample, row_count = collect_sample(size_bytes // _ESTIMATED_ROW_BYTES)
    return (
        collect_sample(df.count())
        if is_large and 2 * len(initial_sample) < target_size
        else (initial_sample, row_count)
    )
