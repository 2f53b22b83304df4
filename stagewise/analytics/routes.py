"""Process mining: observed order routes and their conformance to the standard route."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnotnull, lit, posexplode, when

from stagewise.domain import CANCELLED, FINAL_STAGES, KNOWN_STAGES, OPEN_STAGES, ROUTE
from stagewise.functions.columns import index_in
from stagewise.functions.rounding import percent
from stagewise.functions.times import exact_hours, week_start
from stagewise.operators.lifecycle import (
    count_cases,
    entries,
    ever_entered,
    first_entry,
    is_last_duplicate,
    build_steps,
)
from stagewise.operators.ordering import (
    SLICE_COL,
    PreviousNonNull,
    RowNumber,
    RunningMin,
    GroupSum,
    in_order,
)
from stagewise.schemas import DOUBLE, LONG, TEXT, build_schema
from stagewise.sources.scratch import stash
from stagewise.sources.tables import create_literal_df

_OUTCOME_PROBABILITIES_SCHEMA = build_schema(
    stage=TEXT, transitions=LONG, p_delivered=DOUBLE, p_cancelled=DOUBLE
)


def transitions(logs: DataFrame) -> DataFrame:
    """Return the frequency, order count and duration of each stage transition. Duplicate rows count once."""
    hours = exact_hours("entered_at", "exited_at")
    per_slice = (
        build_steps(entries(logs))
        .filter(isnotnull("to_stage") & is_last_duplicate())
        .groupBy("order_id", SLICE_COL, "from_stage", "to_stage")
        .agg(
            F.count("*").alias("moves"),
            F.sum(hours).alias("hours"),
            F.max(hours).alias("longest"),
        )
    )
    transition_stats = per_slice.groupBy("from_stage", "to_stage").agg(
        expr("sum(moves) AS transitions"),
        count_cases().alias("orders"),
        expr("sum(hours) / sum(moves) AS avg_hours"),
        expr("max(longest) AS max_hours"),
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_stage"))
    return transition_stats.withColumn("share", col("transitions") / outgoing_total)


def get_order_variants(logs: DataFrame) -> DataFrame:
    """Return each order's ``variant`` (distinct stages ordered by first entry) and the hours its log spans.

    Known stages are pivoted into one row per order before the shuffle; only unknown stages add rows.
    """
    unknown_stage = when(~col("stage").isin(*KNOWN_STAGES), col("stage")).alias("stray")
    first_entries = (first_entry(stage).alias(stage) for stage in KNOWN_STAGES)
    visits = [
        f"({stage} AS at, {index} AS turn, '{stage}' AS stage)"
        for index, stage in enumerate(KNOWN_STAGES)
    ]
    visits.append(
        f"(nvl2(stray, first_at, NULL) AS at, {len(KNOWN_STAGES)} AS turn, stray AS stage)"
    )
    return (
        entries(logs)
        .groupBy("order_id", unknown_stage)
        .agg(
            *first_entries,
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .withColumn(
            "visits",
            expr(f"filter(array({', '.join(visits)}), visit -> visit.at IS NOT NULL)"),
        )
        .groupBy("order_id")
        .agg(
            expr(
                "array_join(sort_array(flatten(collect_list(visits))).stage, ' > ') AS variant"
            ),
            exact_hours(F.min("first_at"), F.max("last_at")).alias("span_hours"),
        )
    )


def summarize_variants(logs: DataFrame) -> DataFrame:
    """Rank route variants, most common first, with their share of orders and mean duration."""
    variant_stats = stash(
        get_order_variants(logs)
        .groupBy("variant")
        .agg(F.count("*").alias("orders"), avg("span_hours").alias("avg_span_hours"))
    ).selectExpr("*", "-orders AS rarity")
    ranked = in_order(
        variant_stats,
        [],
        ["rarity", "variant"],
        position=RowNumber(),
        all_orders=GroupSum("orders"),
    )
    return ranked.select(
        "variant",
        "orders",
        percent("orders", "all_orders").alias("pct"),
        "avg_span_hours",
        col("position").cast("int"),
    )


def check_conformance(logs: DataFrame) -> DataFrame:
    """Check each order for route deviations: skips, rework, backward steps and activity after cancellation."""
    on_route = f"stage_order < {len(ROUTE)}"
    steps = build_steps(
        entries(logs),
        came_from=PreviousNonNull(expr(f"if({on_route}, stage_order, NULL)")),
        cancelled_at=RunningMin(
            expr(f"if(from_stage = '{CANCELLED}', entered_at, NULL)")
        ),
    ).withColumn("counts", is_last_duplicate())
    order_stats = steps.groupBy("order_id").agg(
        expr(f"bit_or(if({on_route}, shiftleft(1, stage_order), 0)) AS visited"),
        expr(f"count_if(counts AND {on_route}) AS route_entries"),
        expr("count_if(stage_order < came_from) AS backward_steps"),
        expr("count_if(counts AND entered_at > cancelled_at) AS entries_after_cancel"),
        expr(
            f"count_if(counts AND stage_order >= {len(KNOWN_STAGES)}) AS unknown_entries"
        ),
    )
    # `visited` is a bitmask of route stages. A stage is skipped if its bit is clear but a higher one is set.
    skipped_sql = ", ".join(
        f"if(getbit(visited, {index}) = 0 AND visited > {1 << index}, '{stage}', NULL)"
        for index, stage in enumerate(ROUTE)
    )
    return order_stats.selectExpr(
        "order_id",
        f"array_compact(array({skipped_sql})) AS skipped_stages",
        "route_entries - bit_count(visited) AS reentries",
        "backward_steps",
        "entries_after_cancel",
        "unknown_entries",
    ).withColumn(
        "conforms",
        expr(
            "size(skipped_stages) + reentries + backward_steps + entries_after_cancel + unknown_entries = 0"
        ),
    )


def build_stage_funnel(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Count the orders that reached each route stage, and those that stopped there, per weekly cohort."""
    progress = logs.groupBy("order_id").agg(
        F.max(index_in("stage", ROUTE)).alias("furthest"),
        ever_entered(CANCELLED).alias("cancelled"),
    )
    return (
        orders.filter("order_date IS NOT NULL")
        .join(progress, "order_id", "left")
        .groupBy(week_start("order_date").alias("week_start"), "furthest", "cancelled")
        .count()
        .select("*", posexplode(lit(list(ROUTE))).alias("stage_index", "stage"))
        .groupBy("week_start", "stage_index", "stage")
        .agg(
            expr("sum(count) AS cohort_orders"),
            expr("sum(if(furthest >= stage_index, count, 0)) AS reached"),
            expr(
                "sum(if(furthest = stage_index AND cancelled = 1, count, 0)) AS cancelled_here"
            ),
            expr(
                "sum(if(furthest = stage_index AND cancelled = 0, count, 0)) AS resting_here"
            ),
        )
        .withColumn("reached_pct", percent("reached", "cohort_orders"))
    )


def compute_outcome_probabilities(logs: DataFrame) -> DataFrame:
    """Compute the probability of delivery or cancellation from each open stage, accounting for holds and rework.

    Spark counts the transitions up to each order's first final stage. They define an absorbing Markov
    chain over the nine known stages, so at most 63 counts are collected to the driver to solve it.
    """
    final_stage_time = when(col("from_stage").isin(*FINAL_STAGES), col("entered_at"))
    transition_counts = (
        build_steps(
            entries(logs).filter(col("stage").isin(*KNOWN_STAGES)),
            ended_at=RunningMin(final_stage_time),
        )
        .filter(expr("ended_at IS NULL AND to_stage IS NOT NULL") & is_last_duplicate())
        .groupBy("from_stage", "to_stage")
        .count()
    )
    states = [*OPEN_STAGES, *FINAL_STAGES]
    counts = np.zeros((len(OPEN_STAGES), len(states)), dtype=np.int64)
    for source, target, count in transition_counts.collect():
        counts[states.index(source), states.index(target)] = count
    rows = zip(
        OPEN_STAGES,
        counts.sum(axis=1).tolist(),
        *_compute_absorption_probabilities(counts).T.tolist(),
        strict=True,
    )
    return create_literal_df(logs.sparkSession, rows, _OUTCOME_PROBABILITIES_SCHEMA)


def _compute_absorption_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute each transient state's absorption probabilities from transition counts with absorbing states last."""
    size = len(counts)
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    to_transient = transition_matrix[:, :size]
    to_absorbing = transition_matrix[:, size:]
    # Mask states that cannot reach an absorbing state, since a closed cycle would make the system singular.
    can_terminate = (
        np.linalg.matrix_power(np.eye(size) + to_transient, size)
        @ to_absorbing.sum(axis=1)
        > 0
    )
    probs = np.linalg.solve(
        np.eye(size) - to_transient * np.outer(can_terminate, can_terminate),
        to_absorbing,
    ).clip(min=0)
    return probs / np.maximum(probs.sum(axis=1, keepdims=True), 1)
