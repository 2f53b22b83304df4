"""Timestamp imputation for stages missing from an order's log."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, struct, when

from stagewise.domain import ROUTE, SHIPPED
from stagewise.functions import sla
from stagewise.functions.times import MICROS_PER_HOUR, add_seconds, micros_between
from stagewise.operators.lifecycle import first_entry
from stagewise.operators.quantiles import compute_exact_quantiles
from stagewise.operators.skew import lookup_join
from stagewise.sources.scratch import stash

_STEP_INDEXES = range(len(ROUTE) - 1)


def estimate_missing_stages(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Estimate the entry time of each route stage missing between two logged stages, ``from_stage`` and ``to_stage``.

    ``estimated_at`` is interpolated between the two in proportion to the team's median step durations, and is null if
    the interval is negative. For a missing shipment event, ``sla_stage`` is the SLA outcome implied by the estimate;
    the fact table treats all such orders as on time.
    """
    entry_times = logs.groupBy("order_id").agg(
        array(*map(first_entry, ROUTE)).alias("times")
    )
    # Wrap the team in a struct to make the join key null-safe.
    order_attributes = orders.select(
        "order_id", struct("fulfillment_team").alias("team"), "priority", "order_date"
    )
    routes = stash(order_attributes.join(entry_times, "order_id"))

    offset_seconds_sql = "span::decimal(19, 0) * (usual[index] - usual[before]) div ((usual[after] - usual[before]) * 1000000)"
    stage_names = lit(list(ROUTE))
    can_evaluate_sla = expr(
        f"stage = '{SHIPPED}' AND estimated_at IS NOT NULL AND order_date IS NOT NULL"
    )
    return (
        lookup_join(
            _find_stage_gaps(routes),
            stash(_compute_median_stage_offsets(routes)),
            "team",
        )
        .withColumn("span", micros_between(expr("times[before]"), expr("times[after]")))
        .withColumn(
            "estimated_at",
            when(
                col("span") >= 0,
                add_seconds(expr("times[before]"), expr(offset_seconds_sql)),
            ),
        )
        .withColumn("stage", stage_names[col("index")])
        .select(
            "order_id",
            "stage",
            stage_names[col("before")].alias("from_stage"),
            stage_names[col("after")].alias("to_stage"),
            "estimated_at",
            when(
                can_evaluate_sla, sla.verdict("priority", "order_date", "estimated_at")
            ).alias("sla_stage"),
        )
    )


def _find_stage_gaps(routes: DataFrame) -> DataFrame:
    """Return each missing stage's route ``index`` and those of the nearest logged stages ``before`` and ``after`` it."""
    logged_indexes_template = f"filter(sequence(0, {len(ROUTE) - 1}), other -> times[other] IS NOT NULL AND other {{}} index)"
    return (
        routes.selectExpr("*", "posexplode(times) AS (index, time)")
        .filter("time IS NULL")
        .selectExpr(
            "*",
            f"array_max({logged_indexes_template.format('<')}) AS before",
            f"array_min({logged_indexes_template.format('>')}) AS after",
        )
        .filter("before IS NOT NULL AND after IS NOT NULL")
    )


def _compute_median_stage_offsets(routes: DataFrame) -> DataFrame:
    """Compute each stage's offset from the first stage per team, in microseconds, as the ``usual`` array.

    Offsets are cumulative sums of median step durations. A step with no observations for the team defaults to one hour.
    """
    duration_cols = [
        micros_between(*(col("times")[index] for index in pair))
        for pair in pairwise(range(len(ROUTE)))
    ]
    step_durations = routes.select(
        "team", posexplode(array(*duration_cols)).alias("step", "micros")
    ).filter("micros > 0")
    medians = compute_exact_quantiles(
        step_durations, ["team", "step"], "micros", {"median": 50}
    )
    median_exprs = [
        f"coalesce(max(if(step = {step}, median, NULL)), {MICROS_PER_HOUR})"
        for step in _STEP_INDEXES
    ]
    offsets_sql = ", ".join(
        " + ".join(["0", *median_exprs[:index]]) for index in range(len(ROUTE))
    )
    all_team_medians = (
        routes.select("team").distinct().unionByName(medians, allowMissingColumns=True)
    )
    return all_team_medians.groupBy("team").agg(
        expr(f"array({offsets_sql})::array<decimal(19, 0)> AS usual")
    )
