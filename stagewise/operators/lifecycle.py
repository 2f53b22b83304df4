"""Derive intervals, milestones and bottlenecks from an event log of stage transitions.

The log has no reliable row order and many tied timestamps; a cancellation usually shares the timestamp
of the previous event. *Log order* is the deterministic sort order: by time (nulls first), then by the process's
tie-break columns, if any, then by stage, with listed stages first, others by code point and nulls last.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from stagewise.domain import (
    BACKORDERED,
    CANCELLED,
    CONFIRMED,
    DELIVERED,
    KNOWN_STAGES,
    SHIPPED,
)
from stagewise.functions.columns import ordinal_sort_key, to_sql_literals
from stagewise.functions.labels import decode_label, unlisted_value
from stagewise.functions.times import hundredths_between
from stagewise.operators.ordering import (
    SLICE_COL,
    CarriedMeasure,
    Lead,
    RowNumber,
    in_order,
)
from stagewise.operators.skew import lookup_join
from stagewise.sources.scratch import stash

UNLISTED_STAGE_COL = "_unlisted_stage"
_NEXT_STAGE_ORDER_COL = "_next_stage_order"


@dataclass(frozen=True)
class Process:
    """Column mapping and stage configuration for a keyed event log.

    Attributes:
        case: the case ID column, identifying the order, user or ticket an event belongs to.
        stage: the column with the stage entered.
        time: the event time column, a timestamp without time zone.
        tie_break: columns, such as a sequence number, that order events with the same timestamp.
        stages: the stage order used to break remaining ties.
        copy_order: columns that order events with the same timestamp and stage.
        milestones: output column -> stage whose earliest timestamp it holds.
        flags: output column -> stage whose presence sets it to 1.
        idle_stages: stages excluded from active time and from bottleneck selection.
    """

    case: str
    stage: str
    time: str
    tie_break: Sequence[str] = ()
    stages: Sequence[str] = ()
    copy_order: Sequence[str] = ()
    milestones: Mapping[str, str] = field(default_factory=dict)
    flags: Mapping[str, str] = field(default_factory=dict)
    idle_stages: Sequence[str] = ()

    @property
    def step_order(self) -> list[str]:
        """The :func:`build_steps` output columns that sort a case into log order."""
        return ["entered_at", *self.tie_break, "stage_order", "from_stage"]


FULFILLMENT = Process(
    case="order_id",
    stage="stage",
    time="timestamp",
    stages=KNOWN_STAGES,
    milestones={
        "confirmed_at": CONFIRMED,
        "shipped_at": SHIPPED,
        "delivered_at": DELIVERED,
    },
    flags={"was_backordered": BACKORDERED, "was_cancelled": CANCELLED},
    idle_stages=(BACKORDERED, CANCELLED, DELIVERED),
)


def entries(log: DataFrame, process: Process = FULFILLMENT) -> DataFrame:
    """Filter the log to events with a non-null case, stage and timestamp."""
    return log.filter(
        " AND ".join(
            f"`{name}` IS NOT NULL"
            for name in (process.case, process.stage, process.time)
        )
    )


def get_case_history(
    log: DataFrame, cases: DataFrame, process: Process = FULFILLMENT
) -> DataFrame:
    """Return the events for the given distinct ``cases``, materialized so that the full log is scanned only once."""
    events = log.select(process.case, process.stage, process.time, *process.tie_break)
    return stash(
        lookup_join(events, cases.select(process.case), process.case, "left_semi")
    )


def first_entry(*stages: str, stage: str = "stage", time: str = "timestamp") -> Column:
    """Aggregate: the earliest time at which any of ``stages`` was entered."""
    return expr(f"min(if(`{stage}` IN ({to_sql_literals(*stages)}), `{time}`, NULL))")


def ever_entered(*stages: str, stage: str = "stage") -> Column:
    """Aggregate: 1 if any of ``stages`` was entered, even with a null timestamp, otherwise 0."""
    return expr(f"max(if(`{stage}` IN ({to_sql_literals(*stages)}), 1, 0))")


def log_sort_key(process: Process = FULFILLMENT) -> Column:
    """Build a struct of an event's timestamp, tie-break columns and stage that sorts in log order."""
    stage_order = ordinal_sort_key(process.stage, process.stages).alias("stage_order")
    return struct(process.time, *process.tie_break, stage_order, process.stage)


def max_event_time(log: DataFrame, process: Process = FULFILLMENT) -> Column:
    """Return the latest event time as a scalar subquery. Analyses of open orders use it as the current time."""
    return log.agg(F.max(process.time)).scalar()


def build_steps(
    log: DataFrame,
    process: Process = FULFILLMENT,
    keep: Sequence[str] = (),
    **measures: Lead | CarriedMeasure,
) -> DataFrame:
    """Pair each event with the next event of the same case in log order, dropping events with a null case.

    Returns the event's ``from_stage`` and ``entered_at``, the next event's ``to_stage`` and ``exited_at``,
    the duration in ``hundredths`` of an hour, the log columns listed in ``keep`` and any additional ``measures``.

    Stages are encoded as ``stage_order`` and ``UNLISTED_STAGE_COL`` for the shuffle and sort, then decoded. A measure
    over those two columns therefore shuffles less data than one over ``from_stage``.
    """
    events = log.filter(f"`{process.case}` IS NOT NULL").select(
        process.case,
        *process.tie_break,
        *process.copy_order,
        *keep,
        expr(f"`{process.stage}` AS from_stage"),
        unlisted_value(process.stage, process.stages).alias(UNLISTED_STAGE_COL),
        expr(f"`{process.time}` AS entered_at"),
        ordinal_sort_key(process.stage, process.stages).alias("stage_order"),
    )
    sort_cols = [
        "entered_at",
        *process.tie_break,
        "stage_order",
        UNLISTED_STAGE_COL,
        *process.copy_order,
    ]
    lead_measures = {
        "to_stage": Lead(UNLISTED_STAGE_COL),
        "exited_at": Lead("entered_at"),
        _NEXT_STAGE_ORDER_COL: Lead("stage_order"),
    }
    steps = in_order(events, [process.case], sort_cols, **lead_measures, **measures)
    return steps.withColumns(
        {
            "from_stage": decode_label(
                "stage_order", UNLISTED_STAGE_COL, process.stages
            ),
            "to_stage": decode_label(_NEXT_STAGE_ORDER_COL, "to_stage", process.stages),
            "hundredths": hundredths_between("entered_at", "exited_at"),
        }
    ).drop(UNLISTED_STAGE_COL, _NEXT_STAGE_ORDER_COL)


def is_last_duplicate() -> Column:
    """Return a predicate that deduplicates :func:`build_steps` output, keeping the last copy of each event."""
    return expr("NOT (from_stage <=> to_stage AND entered_at <=> exited_at)")


def count_cases(condition: str = "true", process: Process = FULFILLMENT) -> Column:
    """Aggregate: the number of distinct cases matching ``condition``. Rows must be unique per case and slice.

    Only a few hot keys span multiple slices, so no shuffle by case is needed.
    """
    hot_cases_sql = f"collect_set(`{process.case}`) FILTER (WHERE {condition} AND {SLICE_COL} IS NOT NULL)"
    return expr(
        f"count_if({condition} AND {SLICE_COL} IS NULL) + size({hot_cases_sql})"
    )


def is_work(process: Process = FULFILLMENT) -> Column:
    """Return a predicate for active steps: those whose ``from_stage`` is neither null nor idle."""
    not_idle = [
        f"from_stage <> {to_sql_literals(stage)}" for stage in process.idle_stages
    ]
    return expr(" AND ".join(["from_stage IS NOT NULL", *not_idle]))


def is_finished_work(
    process: Process = FULFILLMENT, ended_by: str = "to_stage"
) -> Column:
    """Return a predicate for bottleneck candidates: active steps whose ``ended_by`` column is not null."""
    return is_work(process) & isnotnull(ended_by)


def longest_step(is_eligible: Column, process: Process = FULFILLMENT) -> Column:
    """Aggregate: the eligible step with the longest rounded duration. Nulls rank last and ties go to the earliest."""
    return F.min(
        when(
            is_eligible,
            struct(_longest_first_sort_key(), *process.step_order, "hundredths"),
        )
    )


def sequence_events(log: DataFrame, process: Process = FULFILLMENT) -> DataFrame:
    """Assign each case's events a 1-based row number ``rn`` in log order."""
    return build_steps(log, process, rn=RowNumber()).select(
        process.case,
        col("from_stage").alias(process.stage),
        col("entered_at").alias(process.time),
        "rn",
    )


def build_stage_intervals(log: DataFrame, process: Process = FULFILLMENT) -> DataFrame:
    """Build one numbered interval per event. A case's last interval has a null end time and duration."""
    return build_steps(log, process, rn=RowNumber()).select(
        process.case,
        "rn",
        "from_stage",
        "to_stage",
        "entered_at",
        "exited_at",
        hours_in_stage(),
    )


def rank_stages(log: DataFrame, process: Process = FULFILLMENT) -> DataFrame:
    """Rank each case's completed active intervals by descending duration. Rank 1 is the bottleneck."""
    completed_steps = build_steps(log, process).filter(is_finished_work(process))
    intervals = stash(
        completed_steps.select(process.case, *process.step_order, "hundredths")
    ).select("*", _longest_first_sort_key())
    ranked = in_order(
        intervals,
        [process.case],
        ["shortness", *process.step_order],
        stage_rank=RowNumber(),
    )
    return ranked.select(
        process.case, "from_stage", "entered_at", hours_in_stage(), "stage_rank"
    )


def milestones(log: DataFrame, process: Process = FULFILLMENT) -> DataFrame:
    """Return one row per case with its milestone times and flags. Unlike :func:`build_timeline`, this needs no sort."""
    cases = log.filter(f"`{process.case}` IS NOT NULL").groupBy(process.case)
    return cases.agg(*milestone_aggregates(process, process.stage, process.time))


def build_timeline(
    log: DataFrame, process: Process = FULFILLMENT, ended_by: str = "to_stage"
) -> DataFrame:
    """Return one row per case with its event count, milestones, flags, active hours and bottleneck.

    ``total_active_hours`` sums the rounded durations of the active steps. ``ended_by`` determines which steps
    are bottleneck candidates: ``to_stage`` selects those followed by a non-null stage, ``hundredths``
    those with a non-null duration.
    """
    summary = (
        build_steps(log, process)
        .groupBy(process.case)
        .agg(
            expr("count(*) AS events"),
            *milestone_aggregates(process, "from_stage", "entered_at"),
            F.sum(when(is_work(process), col("hundredths")).otherwise(0)).alias(
                "active"
            ),
            longest_step(is_finished_work(process, ended_by), process).alias("longest"),
        )
    )
    return summary.selectExpr(
        "* EXCEPT (active, longest)",
        "active / 100 AS total_active_hours",
        "longest.from_stage AS bottleneck_stage",
        "longest.hundredths / 100 AS bottleneck_hours",
    )


def milestone_aggregates(process: Process, stage: str, time: str) -> list[Column]:
    """Build the aggregate expressions for the process's milestones and flags from the given stage and time columns."""
    time_aggs = [
        first_entry(value, stage=stage, time=time).alias(name)
        for name, value in process.milestones.items()
    ]
    return time_aggs + [
        ever_entered(value, stage=stage).alias(name)
        for name, value in process.flags.items()
    ]


def hours_in_stage() -> Column:
    """Return a step's duration in hours, to two decimal places."""
    return expr("hundredths / 100 AS hours_in_stage")


def _longest_first_sort_key() -> Column:
    """Return an ascending sort key that puts the longest step first. Durations are non-negative, so nulls sort last."""
    return expr("coalesce(-hundredths, 1) AS shortness")
