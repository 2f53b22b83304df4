"""Project the stage entry times of planned orders and compare them with actuals.

The route has a fixed length, so each plan's schedule is computed as arrays in a single row and then
exploded to one row per stage. No shuffle or sort is needed beyond the joins on the order id.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    format_string,
    lit,
    posexplode,
    struct,
    when,
)

from stagewise.domain import (
    BACKORDERED,
    CANCELLED,
    PROCESSING,
    ROUTE,
    SHIPPED,
    WORKING_STAGES,
)
from stagewise.functions.columns import alias_columns
from stagewise.functions.rounding import divide_rounded
from stagewise.functions.text import format_tenths
from stagewise.functions.times import add_seconds, hours_between
from stagewise.operators.lifecycle import first_entry

# Inclusive route index ranges: where a plan may have a backorder hold, and after which it may be cancelled.
HOLD_INDEXES = (1, 4)
CANCEL_INDEXES = (1, 5)


@dataclass(frozen=True)
class PaceRule:
    """Multiplies the duration of ``stage`` by ``factor`` for orders whose ``attribute`` equals ``value``."""

    stage: str
    attribute: str
    value: str
    factor: Decimal


# The known slow team, and the transit time of each region relative to the Midwest.
DEFAULT_PACE_RULES = (
    PaceRule(PROCESSING, "fulfillment_team", "Team C", Decimal("3.1")),
    PaceRule(SHIPPED, "region", "Northeast", Decimal("0.7")),
    PaceRule(SHIPPED, "region", "Southeast", Decimal("0.9")),
    PaceRule(SHIPPED, "region", "Southwest", Decimal("1.2")),
    PaceRule(SHIPPED, "region", "West", Decimal("1.4")),
)


def planned_durations(
    orders: DataFrame, plans: DataFrame, rules: Sequence[PaceRule] = DEFAULT_PACE_RULES
) -> DataFrame:
    """Return one row per valid plan and route stage, with its duration scaled by the first matching pace rule.

    A plan is valid if it has a non-negative duration for every working stage.
    """
    return _explode_route_stages(_apply_pace_rules(orders, plans, rules)).selectExpr(
        "order_id",
        "stage_index",
        "stage",
        "bigint(get(stage_seconds, stage_index)) AS base_seconds",
        "double(get(factors, stage_index)) AS factor",
        "get(durations, stage_index) AS planned_seconds",
    )


def build_projected_log(
    orders: DataFrame, plans: DataFrame, rules: Sequence[PaceRule] = DEFAULT_PACE_RULES
) -> DataFrame:
    """Build the stage log that each plan would produce, with ``seq`` numbering the rows of each order.

    As in the actual log, a backorder is timestamped at the end of the hold and a cancellation has the same
    timestamp as the preceding row.
    """
    is_held = expr("stage_index = held_at")
    is_cancelled = expr("stage_index = stopped_at")
    resumed_at = add_seconds(
        "planned_at", when(is_held, col("hold_seconds")).otherwise(0)
    )
    hold_note = format_string(
        "Delay %s hrs before resuming",
        format_tenths(divide_rounded("hold_seconds", 360)),
    )
    cancel_note = format_string("Order cancelled at %s", "stage")
    entry_seq = expr("stage_index + if(stage_index > held_at, 2, 1)")
    cancel_seq = expr("stage_index + if(stage_index >= held_at, 3, 2)")
    log_rows = array(
        _build_log_row(
            entry_seq,
            col("stage"),
            col("planned_at"),
            "stage_entered",
            lit(None).cast("string"),
        ),
        when(
            is_held,
            _build_log_row(
                entry_seq + 1, lit(BACKORDERED), resumed_at, "backordered", hold_note
            ),
        ),
        when(
            is_cancelled,
            _build_log_row(
                cancel_seq, lit(CANCELLED), resumed_at, "cancelled", cancel_note
            ),
        ),
    )
    return (
        _build_stage_schedule(_apply_pace_rules(orders, plans, rules))
        .select("order_id", explode(log_rows).alias("row"))
        .filter("row IS NOT NULL")
        .select("order_id", "row.*")
    )


def plan_vs_actual(
    orders: DataFrame,
    logs: DataFrame,
    plans: DataFrame,
    rules: Sequence[PaceRule] = DEFAULT_PACE_RULES,
) -> DataFrame:
    """Return the delay between planned and actual entry for each stage, and the part added by the previous stage."""
    actuals = logs.groupBy("order_id").agg(
        array(*map(first_entry, ROUTE)).alias("actual_times")
    )
    previous_slip = (
        "get(actual_times, stage_index - 1) - get(planned_times, stage_index - 1)"
    )
    return (
        _build_stage_schedule(
            _apply_pace_rules(orders, plans, rules).join(actuals, "order_id", "left")
        )
        .selectExpr(
            "*",
            "actual_times[stage_index] AS actual_at",
            f"planned_at + ({previous_slip}) AS expected_at",
        )
        .select(
            "order_id",
            "stage",
            "planned_at",
            "actual_at",
            hours_between("planned_at", "actual_at").alias("slip_hours"),
            hours_between("expected_at", "actual_at").alias("added_slip_hours"),
        )
    )


def _apply_pace_rules(
    orders: DataFrame, plans: DataFrame, rules: Sequence[PaceRule]
) -> DataFrame:
    """Join valid plans to their orders and add ``factors`` and ``durations`` arrays for the working stages."""

    def get_factor(stage: str) -> Column:
        matches = [
            when(col(rule.attribute) == rule.value, rule.factor)
            for rule in rules
            if rule.stage == stage
        ]
        return coalesce(*matches, lit(Decimal(1)))

    durations = [
        expr(f"bigint(stage_seconds[{index}] * factors[{index}])")
        for index in range(len(WORKING_STAGES))
    ]
    return (
        plans.filter(
            f"size(stage_seconds) = {len(WORKING_STAGES)} AND forall(stage_seconds, seconds -> seconds >= 0)"
        )
        .join(orders, "order_id")
        .withColumn("factors", array(*map(get_factor, WORKING_STAGES)))
        .withColumn("durations", array(*durations))
    )


def _build_stage_schedule(adjusted_plans: DataFrame) -> DataFrame:
    """Compute ``planned_at`` for each stage up to any cancellation. Invalid holds and cancellations are ignored."""
    is_valid_hold = col("hold_index").between(*HOLD_INDEXES) & (col("hold_seconds") > 0)
    interruption_cols = {
        "held_at": when(is_valid_hold, col("hold_index")),
        "hold_seconds": col("hold_seconds").cast("long"),
        "stopped_at": when(
            col("cancel_index").between(*CANCEL_INDEXES), col("cancel_index")
        ),
    }

    def get_start_time(index: int) -> Column:
        prior_durations = [f"durations[{prior_index}]" for prior_index in range(index)]
        return add_seconds(
            "order_date",
            expr(
                " + ".join(
                    [*prior_durations, f"if({index} > held_at, hold_seconds, 0)"]
                )
            ),
        )

    scheduled_plans = (
        adjusted_plans.filter("order_date IS NOT NULL")
        .withColumns(interruption_cols)
        .withColumn("planned_times", array(*map(get_start_time, range(len(ROUTE)))))
    )
    return (
        _explode_route_stages(scheduled_plans)
        .filter("stopped_at IS NULL OR stage_index <= stopped_at")
        .withColumn("planned_at", expr("planned_times[stage_index]"))
    )


def _explode_route_stages(plans: DataFrame) -> DataFrame:
    return plans.select("*", posexplode(lit(list(ROUTE))).alias("stage_index", "stage"))


def _build_log_row(
    seq: Column, stage: Column, timestamp: Column, event: str, notes: Column
) -> Column:
    return struct(
        *alias_columns(
            {
                "seq": seq,
                "stage": stage,
                "timestamp": timestamp,
                "event": lit(event),
                "notes": notes,
            }
        )
    )
