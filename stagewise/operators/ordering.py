"""Skew-resistant window functions that split the rows of a hot key across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. :func:`in_order` gives the same
results with the window partitioned by key and *slice*: ordinary groups are one slice, and hot groups
are range-partitioned on the sort columns at sampled boundaries. Cross-slice state, such as a running
total, comes from a summary with one row per slice. The table itself is shuffled once,
with a task count that scales with its row count.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    equal_null,
    expr,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    zeroifnull,
)

from stagewise.functions.columns import ColumnOrName, alias_columns
from stagewise.operators.skew import (
    SLICES_PER_PARTITION,
    SliceBoundaries,
    find_cuts,
    estimate_task_count,
)
from stagewise.sources.scratch import stash

SLICE_COL = "_slice"
_BAND_COL = "_band"
_COPY_COL = "_copy"
_POINT_COL = "_point"


@dataclass(frozen=True)
class WindowFrames:
    """Builds window specs that share the same partition and sort columns."""

    partition: Sequence[str]
    order: Sequence[str]

    def ascending(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def ascending_sql(self) -> str:
        partition, order = (
            ", ".join(f"`{name}`" for name in names)
            for names in (self.partition, self.order)
        )
        return f"(PARTITION BY {partition} ORDER BY {order})"

    def so_far(self) -> WindowSpec:
        return self.ascending().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def earlier(self) -> WindowSpec:
        return self.ascending().rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Lead:
    """The next row's value of a sort column, or null for the group's last row. Needs no slice summaries."""

    column: str


class CarriedMeasure(ABC):
    """A window measure computed per slice, then merged with a carry value from the group's slice summaries.

    The default implementations are for additive measures.
    """

    def __init__(self, value: ColumnOrName):
        self.value = value

    @abstractmethod
    def within(self, rows: WindowFrames) -> Column:
        """Compute the partial result within a single slice."""

    def summary(self, order: Sequence[str]) -> Column:
        """Return the aggregate expression that summarizes a slice."""
        return F.sum(self.value)

    def carry(self, summary_col: str, slice_frames: WindowFrames) -> Column:
        """Compute a slice's carry value from the slice summaries of its group."""
        return F.sum(summary_col).over(slice_frames.earlier())

    def complete(self, partial_col: str, carry_col: str) -> Column:
        """Merge the partial result with the carry value. ``carry_col`` is null in groups that were not split."""
        return zeroifnull(partial_col) + zeroifnull(carry_col)


class RunningSum(CarriedMeasure):
    """The cumulative sum through the current row; 0 before the first non-null value."""

    def within(self, rows: WindowFrames) -> Column:
        return F.sum(self.value).over(rows.so_far())


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a 64-bit integer."""

    def __init__(self):
        super().__init__(lit(1))


class RunningMin(CarriedMeasure):
    """The cumulative minimum through the current row."""

    def within(self, rows: WindowFrames) -> Column:
        return F.min(self.value).over(rows.so_far())

    def summary(self, order: Sequence[str]) -> Column:
        return F.min(self.value)

    def carry(self, summary_col: str, slice_frames: WindowFrames) -> Column:
        return F.min(summary_col).over(slice_frames.earlier())

    def complete(self, partial_col: str, carry_col: str) -> Column:
        return least(partial_col, carry_col)


class GroupSum(CarriedMeasure):
    """The sum over the whole group."""

    def within(self, rows: WindowFrames) -> Column:
        unbounded_window = rows.ascending().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(self.value).over(unbounded_window)

    def carry(self, summary_col: str, slice_frames: WindowFrames) -> Column:
        return GroupSum(summary_col).within(slice_frames)

    def complete(self, partial_col: str, carry_col: str) -> Column:
        return coalesce(carry_col, partial_col)


class GroupSize(GroupSum):
    """The number of rows in the group."""

    def __init__(self):
        super().__init__(lit(1))


class PreviousNonNull(CarriedMeasure):
    """The last non-null value before the current row."""

    def within(self, rows: WindowFrames) -> Column:
        return last(self.value, ignorenulls=True).over(rows.earlier())

    def summary(self, order: Sequence[str]) -> Column:
        return max_by(self.value, when(isnotnull(self.value), struct(*order)))

    def carry(self, summary_col: str, slice_frames: WindowFrames) -> Column:
        return PreviousNonNull(summary_col).within(slice_frames)

    def complete(self, partial_col: str, carry_col: str) -> Column:
        return coalesce(partial_col, carry_col)


def in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: Lead | CarriedMeasure,
) -> DataFrame:
    """Add ``measures`` to ``rows``, partitioned by ``keys`` and sorted by ``order`` (ascending, nulls first).

    Without keys the whole table is one group. Rows that tie on ``order`` must be interchangeable for the
    measures. ``rows`` is sampled eagerly and read again later, so it must be deterministic; materialize it
    with ``stash`` first if it is expensive to recompute.

    The result also includes ``SLICE_COL``, which is null in groups that were not split. It is partitioned
    by the keys and that column, so an aggregation that groups by them needs no further shuffle. Do not
    filter on ``SLICE_COL``: predicate pushdown would inline the entire binary search into the filter.
    """
    boundaries = find_cuts(rows, keys, order)
    if boundaries.repeats >= SLICES_PER_PARTITION:
        # Too many tied rows for one slice. Materialize a unique row ID as a stable tiebreaker.
        rows = stash(rows.withColumn(_COPY_COL, monotonically_increasing_id()))
        order = [*order, _COPY_COL]
        boundaries = find_cuts(rows, keys, order)

    sliced_df = _with_slice(rows, boundaries)
    if (
        num_tasks := estimate_task_count(boundaries.row_count)
    ) > rows.sparkSession.sparkContext.defaultParallelism:
        # Without boundaries the slice is constant and Spark drops it from the window, so including it would add a shuffle.
        sliced_df = sliced_df.repartition(
            num_tasks, *keys, *([SLICE_COL] if boundaries.points else [])
        )
    frames = WindowFrames([*keys, SLICE_COL], order)
    lead_measures = {
        name: measure for name, measure in measures.items() if isinstance(measure, Lead)
    }
    carried_measures = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, CarriedMeasure)
    }
    result_df = sliced_df.withColumns(
        _build_lead_columns(lead_measures, frames, boundaries)
        | {name: m.within(frames) for name, m in carried_measures.items()}
    )
    if carried_measures:
        result_df = _apply_slice_carries(
            result_df,
            _compute_slice_carries(rows, boundaries, order, carried_measures),
            keys,
            carried_measures,
        )
    return result_df.drop(_COPY_COL)


def sort_with_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Globally sort ascending by ``order``, which must be unique, and add a 1-based ``position`` column.

    Scales to any table size. Adjacent slices go to the same partition, in order, so one shuffle both
    numbers and sorts the rows.
    """
    boundaries = find_cuts(rows, [], order)
    measures = {"position": RowNumber()}
    bucketed_df = _with_slice(rows, boundaries).withColumn(
        _BAND_COL, expr(f"int(zeroifnull({SLICE_COL}) div {SLICES_PER_PARTITION})")
    )
    repartitioned_df = bucketed_df.repartitionById(
        len(boundaries.points) // SLICES_PER_PARTITION + 1, _BAND_COL
    )
    numbered_df = repartitioned_df.withColumn(
        "position", RowNumber().within(WindowFrames([_BAND_COL, SLICE_COL], order))
    )
    return _apply_slice_carries(
        numbered_df,
        _compute_slice_carries(rows, boundaries, order, measures),
        [],
        measures,
    ).drop(_BAND_COL, SLICE_COL)


def with_position(
    summary_df: DataFrame, *order: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` column to a small summary, such as one row per team or day."""
    return summary_df.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def _with_slice(rows: DataFrame, boundaries: SliceBoundaries) -> DataFrame:
    """Assign each row of a hot group its slice index: the number of boundaries at or before it.

    Uses a binary search with one projection per level.
    """
    is_hot = boundaries.is_hot()
    sort_key = struct(*boundaries.point_type.names).cast(
        boundaries.point_type.toNullable()
    )
    rows = rows.withColumns(
        {SLICE_COL: when(is_hot, 0), _POINT_COL: when(is_hot, sort_key)}
    )
    for level in reversed(range(len(boundaries.points).bit_length())):
        stride = 1 << level
        pivot = f"get({boundaries.constant(stride - 1, 2 * stride)}, {SLICE_COL})"
        rows = rows.withColumn(
            SLICE_COL, expr(f"2 * {SLICE_COL} + if({pivot} <= {_POINT_COL}, 1, 0)")
        )
    return rows.drop(_POINT_COL)


def _build_lead_columns(
    measures: dict[str, Lead], frames: WindowFrames, boundaries: SliceBoundaries
) -> dict[str, Column]:
    """Build ``lead`` expressions that work across slice boundaries.

    Boundaries are actual rows, so a slice's last row is followed by the next boundary, if it is in the same group.
    """
    next_boundary = f"get({boundaries.constant()}, {SLICE_COL})"
    window = frames.ascending_sql()
    at_boundary = " AND ".join(
        [
            f"lead(false, 1, true) OVER {window}",
            *(f"{next_boundary}.`{key}` <=> `{key}`" for key in boundaries.keys),
        ]
    )
    return {
        name: expr(
            f"if({at_boundary}, {next_boundary}.`{measure.column}`, lead(`{measure.column}`) OVER {window})"
        )
        for name, measure in measures.items()
    }


def _compute_slice_carries(
    rows: DataFrame,
    boundaries: SliceBoundaries,
    order: Sequence[str],
    measures: dict[str, CarriedMeasure],
) -> DataFrame:
    """Compute carry values, one row per slice of a hot group. The result size is bounded by the sample size."""
    summaries_df = (
        _with_slice(rows.filter(boundaries.is_hot()), boundaries)
        .groupBy(*boundaries.keys, SLICE_COL)
        .agg(
            *alias_columns(
                {name: measure.summary(order) for name, measure in measures.items()}
            )
        )
    )
    slice_frames = WindowFrames(boundaries.keys, [SLICE_COL])
    return summaries_df.withColumns(
        {name: measure.carry(name, slice_frames) for name, measure in measures.items()}
    )


def _apply_slice_carries(
    rows: DataFrame,
    carries_df: DataFrame,
    keys: Sequence[str],
    measures: dict[str, CarriedMeasure],
) -> DataFrame:
    carries_df = carries_df.toDF(*(f"_carry_{name}" for name in carries_df.columns))
    join_conditions = [
        expr(f"{SLICE_COL} = _carry_{SLICE_COL}"),
        *(equal_null(key, f"_carry_{key}") for key in keys),
    ]
    return (
        rows.join(broadcast(carries_df), join_conditions, "left")
        .withColumns(
            {
                name: measure.complete(name, f"_carry_{name}")
                for name, measure in measures.items()
            }
        )
        .drop(*carries_df.columns)
    )
