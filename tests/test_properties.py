"""Property-based tests that compare the order fact table with a reference implementation on arbitrary logs."""

from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stagewise.domain import KNOWN_STAGES, SLA_HOURS
from stagewise.operators.fact import order_fact
from tests.support import cases
from tests.support.compare import assert_same_rows

STAGE_ORDER = (*KNOWN_STAGES, "Returned", "shipped", None)
SECONDS = st.sampled_from(
    [None, -18, 0, 17, 18, 36, 54, 86_400, 86_401, 172_801, 259_200, 259_201]
)
HISTORY = st.lists(
    st.tuples(SECONDS, st.sampled_from(STAGE_ORDER)), min_size=1, max_size=6
)
ORDERS = st.lists(
    st.tuples(st.sampled_from([*SLA_HOURS, "Rush", None]), HISTORY),
    min_size=60,
    max_size=60,
)


def hours(seconds):
    return (
        None
        if seconds is None
        else float((Decimal(seconds) / 3600).quantize(Decimal("0.01"), ROUND_HALF_UP))
    )


def reference_order_metrics(priority, history):
    """Return an order's expected hours to ship, SLA breach flag, cancellation flag and bottleneck stage."""
    events = sorted(
        history,
        key=lambda event: (
            event[0] is not None,
            event[0] or 0,
            STAGE_ORDER.index(event[1]),
        ),
    )
    seconds_to_ship = min(
        (
            offset
            for offset, stage in events
            if stage == "Shipped" and offset is not None
        ),
        default=None,
    )
    dwell_times = [
        (-1 if start is None else hours(end - start), stage)
        for (start, stage), (end, next_stage) in pairwise(events)
        if next_stage and stage not in (None, "Backordered", "Cancelled", "Delivered")
    ]
    breached = seconds_to_ship is not None and seconds_to_ship > 3600 * SLA_HOURS.get(
        priority, 72
    )
    cancelled = any(stage == "Cancelled" for _, stage in events)
    return (
        hours(seconds_to_ship),
        int(breached),
        int(cancelled),
        max(dwell_times, key=lambda dwell: dwell[0], default=(0, None))[1],
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    orders=ORDERS,
    shuffler=st.randoms(use_true_random=True),
    partitions=st.integers(1, 5),
)
def test_order_fact_matches_reference_for_any_row_order_and_partitioning(
    spark, orders, shuffler, partitions
):
    log_rows = [
        (
            cases.order_id(n),
            stage,
            None if offset is None else cases.placed_at(n) + timedelta(seconds=offset),
            None,
            None,
        )
        for n, (_, history) in enumerate(orders)
        for offset, stage in history
    ]
    shuffler.shuffle(log_rows)
    orders_df, logs_df = cases.tables(
        spark,
        [cases.order(n, priority) for n, (priority, _) in enumerate(orders)],
        log_rows,
    )

    fact_df = order_fact(
        orders_df, logs_df.repartition(partitions), include_cancelled=True
    )

    actual_df = fact_df.select(
        "order_id",
        "time_to_ship_hours",
        "sla_breached",
        "was_cancelled",
        "bottleneck_stage",
    )
    assert_same_rows(
        actual_df,
        [
            (cases.order_id(n), *reference_order_metrics(*order))
            for n, order in enumerate(orders)
        ],
    )
