"""Compute order timelines as of each of several incremental batches, sorting the full log only once.

A new row splits only the interval it falls into. The log is therefore sorted once together with all pending rows,
unaffected intervals are aggregated to one summary per order, and only the affected ones are re-sorted, for
all batches in a single pass. A long-running order's history therefore adds no per-batch cost.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, struct

from stagewise.operators.lifecycle import (
    FULFILLMENT,
    is_finished_work,
    longest_step,
    milestone_aggregates,
    build_steps,
)
from stagewise.operators.ordering import Lead
from stagewise.operators.skew import lookup_join
from stagewise.sources.parallel import side_by_side
from stagewise.sources.scratch import stash

# Tie-break order: existing rows that only close an interval, then existing rows that open one, then new rows.
_CLOSING, _OLD, _NEW = range(3)
_PROCESS_ORDERED_BY_ROLE = replace(FULFILLMENT, copy_order=("role",))


class IncrementalLog:
    """An event log whose rows are tagged with a ``batch_no``, which is null for existing rows."""

    def __init__(self, rows: DataFrame):
        with_role = rows.withColumn("role", expr(f"nvl2(batch_no, {_NEW}, {_OLD})"))
        steps = stash(
            build_steps(
                with_role,
                _PROCESS_ORDERED_BY_ROLE,
                keep=["batch_no"],
                next_role=Lead("role"),
            )
        )
        is_split = expr(f"role = {_NEW} OR next_role <=> {_NEW}")
        start_event = (
            "struct(from_stage AS stage, entered_at AS timestamp, role, batch_no)"
        )
        end_event = f"struct(to_stage AS stage, exited_at AS timestamp, {_CLOSING} AS role, int(NULL) AS batch_no)"
        boundary_events = f"inline(if(next_role = {_OLD}, array({start_event}, {end_event}), array({start_event})))"
        self._settled, self._unsettled = side_by_side(
            rows.sparkSession,
            lambda: stash(_summarize_steps(steps.filter(~is_split))),
            lambda: stash(
                steps.filter(is_split).selectExpr("order_id", boundary_events)
            ),
        )

    def timeline_after(self, affected_orders: DataFrame) -> DataFrame:
        """Return each order's milestones, flags and bottleneck as of every batch in its ``touched_in`` array.

        ``affected_orders`` must have one row per order. The result is keyed as in :func:`per_batch`.
        """
        unchanged_summaries = per_batch(self._settled.join(affected_orders, "order_id"))
        visible_events = per_batch(
            stash(lookup_join(self._unsettled, affected_orders, "order_id")),
            since="batch_no",
        )
        partial_summaries = unchanged_summaries.union(
            _summarize_steps(
                build_steps(visible_events, _PROCESS_ORDERED_BY_ROLE).filter(
                    f"role <> {_CLOSING}"
                )
            )
        )
        return partial_summaries.groupBy("order_id").agg(*_summary_merge_aggregates())


def per_batch(rows: DataFrame, since: str | None = None) -> DataFrame:
    """Explode ``touched_in`` to one row per batch, dropping batches before the ``since`` column if it is set.

    ``order_id`` becomes a composite key of ``batch`` and ``order_id``, so any per-order operation processes all
    batches independently in a single pass.
    """
    exploded = rows.withColumn("batch", explode("touched_in"))
    if since:
        exploded = exploded.filter(f"{since} IS NULL OR {since} <= batch")
    return exploded.withColumn("order_id", struct("batch", "order_id")).drop(
        "batch", "touched_in"
    )


def _summarize_steps(steps: DataFrame) -> DataFrame:
    milestone_aggs = milestone_aggregates(FULFILLMENT, "from_stage", "entered_at")
    return steps.groupBy("order_id").agg(
        *milestone_aggs, longest_step(is_finished_work()).alias("longest")
    )


def _summary_merge_aggregates() -> list[Column]:
    return [
        *(F.min(name).alias(name) for name in FULFILLMENT.milestones),
        *(F.max(name).alias(name) for name in FULFILLMENT.flags),
        F.min("longest")["from_stage"].alias("bottleneck_stage"),
    ]
