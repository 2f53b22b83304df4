"""Process discovery from the stage log, and conformance checking by replaying each order against the model.

A *transition* is an order moving directly from one stage to another; a null source marks its start and a null target
its end. The model is the table of all transitions with their exact counts, each classified by relation:

- ``start`` and ``end``;
- ``sequence``, or ``choice`` if the source has another outgoing transition that is not concurrent with this one;
- ``loop``: usually returns to a stage that the order has already visited;
- ``concurrent``: either stage can come first, but a single order rarely transitions in both directions;
- ``noise``: too infrequent to be part of the process, according to the :class:`NoiseThresholds`.

Frequencies count orders rather than rows, so that one standing order cannot skew the model. Only joins and
aggregations are used and nothing is collected to the driver, so the log may have any number of stages.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    expr,
    first,
    isnotnull,
    last,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stagewise.functions.labels import decode_label
from stagewise.operators.lifecycle import (
    FULFILLMENT,
    UNLISTED_STAGE_COL,
    entries,
    build_steps,
)
from stagewise.operators.ordering import SLICE_COL, PreviousNonNull
from stagewise.operators.skew import lookup_join
from stagewise.sources.scratch import stash

_TRANSITION_KEYS = ["source", "stage"]
_IS_FORWARD_TRANSITION = "relation IN ('start', 'sequence', 'choice')"


@dataclass(frozen=True)
class NoiseThresholds:
    """Thresholds for noise filtering. A transition that fails them stays in the model, marked as ``noise``.

    Attributes:
        orders: minimum number of orders for a transition, regardless of log size.
        move_share: minimum share of either the source's outgoing or the target's incoming transitions, so that a
            rare stage is evaluated against its own volume.
        exception_share: share of orders below which skipping a stage, or proceeding without a concurrent one, is
            attributed to missing log rows.
        concurrent_share: minimum ratio of the less frequent to the more frequent direction for concurrent stages.
    """

    orders: int = 2
    move_share: float = 0.02
    exception_share: float = 0.15
    concurrent_share: float = 0.2


@dataclass(frozen=True)
class ProcessModel:
    """A process model discovered from a stage log.

    Attributes:
        moves: each transition's ``source``, ``stage``, ``orders``, ``relation`` and whether it ``may_repeat`` a stage.
        prerequisites: the stages ``needed`` before each transition that joins concurrent branches.
    """

    moves: DataFrame
    prerequisites: DataFrame

    def relations(self) -> DataFrame:
        """Return every transition with its relation and order count. Each concurrent pair is listed once."""
        deduplicated_df = self.moves.filter(
            "relation <> 'concurrent' OR source < stage"
        )
        return deduplicated_df.selectExpr(
            "source AS from_stage", "stage AS to_stage", "relation", "orders"
        )


def discover_process_model(
    logs: DataFrame, thresholds: NoiseThresholds = NoiseThresholds()
) -> tuple[ProcessModel, DataFrame]:
    """Discover a process model from a stage log and return it with the :func:`replay` results for that log."""
    counted_df = _merge_slices(_with_slice_counts(_extract_transitions(logs)))
    traces_df = counted_df.drop("tally")
    transitions_df = _mark_choice_relations(
        _mark_shortcuts_as_noise(
            _classify_initial_relations(_count_transitions(counted_df), thresholds),
            thresholds,
        )
    )
    model = ProcessModel(
        transitions_df,
        stash(_infer_prerequisites(traces_df, transitions_df, thresholds)),
    )
    return model, _score(traces_df, model)


def replay(logs: DataFrame, model: ProcessModel) -> DataFrame:
    """Replay every order in a stage log against the model. Duplicate rows are counted once.

    An entry conforms if its transition is part of the process, revisits a stage only where the model allows it, and
    meets its prerequisites; ``fitness`` is the fraction of conforming entries. After a deviation, replay continues
    from the stage entered. ``unknown_entries`` counts entries into stages reached only by noise, and ``completed``
    indicates whether the order has reached an end stage of the process.
    """
    return _score(_merge_slices(_extract_transitions(logs)), model)


def _extract_transitions(logs: DataFrame) -> DataFrame:
    """Return each distinct entry with its ``source`` stage, plus an end row with a null stage for each order.

    ``before`` flags stages already visited in the same slice. The log is shuffled once and stays partitioned by
    order and slice.
    """
    lag_columns = {
        "source_order": "stage_order",
        "source": UNLISTED_STAGE_COL,
        "source_at": "entered_at",
    }
    is_new = "NOT (source <=> from_stage AND source_at <=> entered_at)"
    is_last = "to_stage IS NULL"
    first_entered_at = F.min("entered_at").over(
        Window.partitionBy("order_id", SLICE_COL, "from_stage")
    )
    return (
        build_steps(
            entries(logs),
            **{name: PreviousNonNull(column) for name, column in lag_columns.items()},
        )
        .withColumn(
            "source", decode_label("source_order", "source", FULFILLMENT.stages)
        )
        .filter(f"{is_new} OR {is_last}")
        .withColumns({"is_new": expr(is_new), "is_last": expr(is_last)})
        .withColumn("before", col("entered_at") > first_entered_at)
        .selectExpr("*", "explode(array(false, true)) AS ends")
        .filter("if(ends, is_last, is_new)")
        .selectExpr(
            "order_id",
            SLICE_COL,
            "if(ends, from_stage, source) AS source",
            "if(ends, NULL, from_stage) AS stage",
            "if(ends, NULL, entered_at) AS timestamp",
            "before AND NOT ends AS before",
        )
    )


def _with_slice_counts(traces_df: DataFrame) -> DataFrame:
    """Summarize each transition per slice in a ``tally`` struct on one of its rows, without another shuffle."""
    pair_window = Window.partitionBy("order_id", SLICE_COL, "pair").orderBy(
        "source", "before"
    )
    transition_window = Window.partitionBy(
        "order_id", SLICE_COL, "pair", "source"
    ).orderBy("before")
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    is_one_way = equal_null(
        *(
            fn("source").over(pair_window.rowsBetween(*full_frame))
            for fn in (first, last)
        )
    )
    has_revisit = last("before").over(transition_window.rowsBetween(*full_frame))
    return (
        traces_df.withColumn("pair", sort_array(array(*_TRANSITION_KEYS)))
        .withColumn("ways", when(is_one_way, 1).otherwise(2))
        .withColumns(
            {"ever": has_revisit, "turn": row_number().over(transition_window)}
        )
        .selectExpr(
            *traces_df.columns,
            "if(turn = 1, struct(ever, before AS `only`, ways), NULL) AS tally",
        )
    )


def _merge_slices(traces_df: DataFrame) -> DataFrame:
    """Materialize the traces, recomputing ``before`` per order and replacing the slice column with ``is_hot``.

    Revisits within each slice of a hot (skewed) order are already flagged, so only the slice's first entry into each
    stage has to be compared across slices.
    """
    traces_df = stash(
        traces_df.withColumn("is_hot", isnotnull(SLICE_COL)).drop(SLICE_COL)
    )
    needs_check = expr("is_hot AND NOT before AND stage IS NOT NULL")
    first_entered_at = F.min("timestamp").over(Window.partitionBy("order_id", "stage"))
    return traces_df.filter(~needs_check).union(
        stash(
            traces_df.filter(needs_check).withColumn(
                "before", col("timestamp") > first_entered_at
            )
        )
    )


def _count_transitions(traces_df: DataFrame) -> DataFrame:
    """Count each transition's ``orders``, and those for which it is ever a revisit, always one, or bidirectional.

    A regular order has a single slice, so its ``tally`` values are final. A hot order's transitions are partially
    aggregated to a few rows before the shuffle.
    """
    pair_window = Window.partitionBy("order_id", sort_array(array(*_TRANSITION_KEYS)))
    hot_orders_df = (
        traces_df.filter("is_hot")
        .groupBy("order_id", *_TRANSITION_KEYS)
        .agg(bool_or("before").alias("ever"), bool_and("before").alias("only"))
        .withColumn("ways", count("*").over(pair_window))
    )
    return stash(
        traces_df.filter("NOT is_hot AND tally IS NOT NULL")
        .select(*_TRANSITION_KEYS, "tally.*")
        .unionByName(hot_orders_df.drop("order_id"))
        .groupBy(*_TRANSITION_KEYS)
        .agg(
            expr("count(*) AS orders"),
            expr("count_if(ever) AS repeating"),
            expr("count_if(`only`) AS looping"),
            expr("count_if(ways = 2) AS both_ways"),
        )
    )


def _classify_initial_relations(
    counts_df: DataFrame, thresholds: NoiseThresholds
) -> DataFrame:
    """Classify each transition from its own counts and its reverse's. Forward transitions start as ``sequence``."""
    stage_totals = {
        f"{key}_orders": F.sum("orders").over(Window.partitionBy(key))
        for key in _TRANSITION_KEYS
    }
    min_orders_expr = f"greatest({thresholds.orders}, {thresholds.move_share} * least(source_orders, stage_orders))"
    pair_window = Window.partitionBy(sort_array(array(*_TRANSITION_KEYS)))
    frequent_orders = expr("if(frequent, orders, 0)")
    min_direction_orders = when(
        count("*").over(pair_window) == 2, F.min(frequent_orders).over(pair_window)
    )
    relation_expr = f"""CASE
        WHEN NOT frequent THEN 'noise'
        WHEN stage IS NULL THEN if(2 * orders > source_orders, 'end', 'noise')
        WHEN source IS NULL THEN 'start'
        WHEN rarer >= {thresholds.concurrent_share} * commoner AND 2 * both_ways < rarer THEN 'concurrent'
        WHEN 2 * looping > orders THEN 'loop'
        ELSE 'sequence' END"""
    return stash(
        counts_df.withColumns(stage_totals)
        .withColumn("frequent", expr(f"orders >= {min_orders_expr}"))
        .withColumns(
            {
                "rarer": min_direction_orders,
                "commoner": F.max("orders").over(pair_window),
            }
        )
        .selectExpr(
            *_TRANSITION_KEYS,
            "orders",
            *stage_totals,
            f"{relation_expr} AS relation",
            f"repeating >= {thresholds.move_share} * orders AS may_repeat",
        )
    )


def _mark_shortcuts_as_noise(
    transitions_df: DataFrame, thresholds: NoiseThresholds
) -> DataFrame:
    """Mark a forward transition as noise if it skips a stage that far more orders pass through.

    Both edges of such a two-hop path are much more frequent than the shortcut, so one is among the few dominant edges
    of the shortcut's lower-volume endpoint. Starting from those edges avoids a join explosion on high-degree stages.
    """
    edges_df = transitions_df.filter(
        "relation <> 'noise' AND stage IS NOT NULL AND NOT source <=> stage"
    )
    dominant_share = thresholds.move_share / thresholds.exception_share
    first_hop_df = edges_df.selectExpr(
        "array(source) AS start", "stage AS via", "orders AS first", "source_orders"
    )
    second_hop_df = edges_df.selectExpr(
        "source AS via", "stage", "orders AS second", "stage_orders"
    )
    direct_df = transitions_df.filter(_IS_FORWARD_TRANSITION).selectExpr(
        "array(source) AS start", "stage", "orders"
    )
    from_source_df = direct_df.join(
        first_hop_df.filter(f"first >= {dominant_share} * source_orders"), "start"
    )
    from_target_df = direct_df.join(
        second_hop_df.filter(f"second >= {dominant_share} * stage_orders"), "stage"
    )
    paths_df = from_source_df.join(second_hop_df, ["via", "stage"]).unionByName(
        from_target_df.join(first_hop_df, ["start", "via"])
    )
    bypassed_paths_df = paths_df.filter(
        f"orders < {thresholds.exception_share} * least(first, second)"
    )
    shortcuts_df = bypassed_paths_df.selectExpr(
        "start", "stage", "true AS skips"
    ).distinct()
    flagged_df = transitions_df.withColumn("start", array("source")).join(
        shortcuts_df, ["start", "stage"], "left"
    )
    return stash(
        flagged_df.selectExpr(
            *_TRANSITION_KEYS,
            "orders",
            "if(skips, 'noise', relation) AS relation",
            "may_repeat",
        )
    )


def _mark_choice_relations(transitions_df: DataFrame) -> DataFrame:
    """Mark a forward transition as a choice unless all other branches from its source are concurrent with it."""
    forward_df = transitions_df.filter("relation = 'sequence'").select(
        *_TRANSITION_KEYS
    )
    concurrent_df = forward_df.join(
        _get_concurrent_pairs(transitions_df, "stage", "other"), "stage"
    )
    concurrent_counts_df = (
        concurrent_df.join(forward_df.toDF("source", "other"), ["source", "other"])
        .groupBy(*_TRANSITION_KEYS)
        .count()
    )
    out_degree = expr("count_if(relation IN ('sequence', 'end'))").over(
        Window.partitionBy("source")
    )
    is_choice = (col("relation") == "sequence") & (out_degree > 1 + zeroifnull("count"))
    relation = when(is_choice, "choice").otherwise(col("relation"))
    return stash(
        transitions_df.join(concurrent_counts_df, _TRANSITION_KEYS, "left")
        .withColumn("relation", relation)
        .drop("count")
    )


def _get_concurrent_pairs(transitions_df: DataFrame, *column_names: str) -> DataFrame:
    return (
        transitions_df.filter("relation = 'concurrent'")
        .select(*_TRANSITION_KEYS)
        .toDF(*column_names)
    )


def _infer_prerequisites(
    traces_df: DataFrame, transitions_df: DataFrame, thresholds: NoiseThresholds
) -> DataFrame:
    """Infer the prerequisite stages of each transition.

    A stage qualifies if it is concurrent with the source, leads to the target, and nearly all orders have visited it
    by the time of the transition.
    """
    predecessors_df = transitions_df.filter(_IS_FORWARD_TRANSITION).selectExpr(
        "source AS needed", "stage"
    )
    allowed_df = transitions_df.filter("relation <> 'noise'").select(*_TRANSITION_KEYS)
    candidates_df = allowed_df.join(
        _get_concurrent_pairs(transitions_df, "source", "needed"), "source"
    ).join(predecessors_df, ["needed", "stage"])
    status_df = _with_prerequisite_status(traces_df, stash(candidates_df)).filter(
        "NOT before"
    )
    unmet_rates_df = status_df.groupBy(*_TRANSITION_KEYS, "needed").agg(
        expr("count_if(NOT met) / count(*) AS unmet")
    )
    return unmet_rates_df.filter(col("unmet") < thresholds.exception_share).drop(
        "unmet"
    )


def _with_prerequisite_status(
    traces_df: DataFrame, prerequisites_df: DataFrame
) -> DataFrame:
    """Return one row per entry and ``needed`` stage, with ``met`` set if the order had visited that stage by then."""
    lookup_df = prerequisites_df.groupBy(*_TRANSITION_KEYS).agg(
        collect_list("needed").alias("needs")
    )
    required_df = lookup_join(traces_df, lookup_df, _TRANSITION_KEYS).withColumn(
        "needed", explode("needs")
    )
    first_visits_df = traces_df.filter("NOT before").selectExpr(
        "order_id", "stage AS needed", "timestamp AS met_at"
    )
    prerequisite_visits_df = lookup_join(
        first_visits_df,
        prerequisites_df.select("needed").distinct(),
        "needed",
        "left_semi",
    )
    joined_df = lookup_join(
        required_df, prerequisite_visits_df, ["order_id", "needed"], "left"
    )
    return joined_df.withColumn("met", expr("coalesce(met_at <= timestamp, false)"))


def _score(traces_df: DataFrame, model: ProcessModel) -> DataFrame:
    transitions_df = model.moves.filter("relation <> 'noise'")
    allowed_df = transitions_df.select(
        struct(*_TRANSITION_KEYS).alias("move"),
        expr("may_repeat OR relation <> 'concurrent' AS again"),
    )
    stages_df = transitions_df.groupBy(coalesce("stage", "source").alias("stage")).agg(
        expr("bool_or(relation = 'end') AS is_final")
    )
    entries_df = traces_df.filter("stage IS NOT NULL").drop("is_hot")
    unconstrained_df = lookup_join(
        entries_df,
        model.prerequisites.select(*_TRANSITION_KEYS).distinct(),
        _TRANSITION_KEYS,
        "left_anti",
    )
    constrained_df = (
        _with_prerequisite_status(entries_df, model.prerequisites)
        .groupBy(*entries_df.columns)
        .agg(bool_and("met").alias("met"))
    )
    status_df = unconstrained_df.withColumn("met", lit(True)).unionByName(
        constrained_df
    )
    joined_df = lookup_join(
        status_df.withColumn("move", struct(*_TRANSITION_KEYS)),
        allowed_df,
        "move",
        "left",
    )
    return (
        lookup_join(joined_df, stages_df, "stage", "left")
        .withColumn("fits", expr("again IS NOT NULL AND (again OR NOT before) AND met"))
        .groupBy("order_id")
        .agg(
            expr("count(*) AS entries"),
            expr("count_if(NOT fits AND is_final IS NOT NULL) AS forbidden_moves"),
            expr("count_if(is_final IS NULL) AS unknown_entries"),
            expr("count_if(fits) / count(*) AS fitness"),
            expr("min(timestamp) FILTER (WHERE NOT fits) AS first_deviation_at"),
            expr("count_if(is_final) > 0 AS completed"),
        )
    )
