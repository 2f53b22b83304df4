"""Test analytics on a few synthetic orders against hand-calculated results."""

from datetime import timedelta

import pytest

from stagewise import schemas
from stagewise.analytics import schedule
from stagewise.analytics.dwell import team_bottlenecks
from stagewise.analytics.gaps import estimate_missing_stages
from stagewise.analytics.kpis import on_time_rate_by_tier
from stagewise.analytics.panels import get_filter_options
from stagewise.analytics.relief import estimate_bottleneck_savings
from stagewise.analytics.service_levels import breach_bottlenecks
from stagewise.jobs import standardize
from stagewise.operators.fact import order_fact
from stagewise.sources.tables import create_literal_df
from tests.support import cases
from tests.support.compare import assert_same_rows

SECONDS_PER_HOUR = 3_600
ONE_TO_SIX_HOURS = [hours * SECONDS_PER_HOUR for hours in range(1, 7)]


def after(hours):
    """Return the timestamp the given number of hours after an odd-numbered order was placed."""
    return cases.placed_at(1) + timedelta(hours=hours)


def make_order_tables(spark, *order_specs):
    """Build orders and logs DataFrames from (fields, event string) pairs, using odd order numbers."""
    numbered_specs = [(2 * index + 1, *spec) for index, spec in enumerate(order_specs)]
    log_rows = [
        row
        for number, _, events in numbered_specs
        for row in cases.make_log_rows(number, events)
    ]
    return cases.tables(
        spark,
        [cases.order(number, **fields) for number, fields, _ in numbered_specs],
        log_rows,
    )


def make_orders_and_plans(
    spark, stage_seconds, hold=(None, None), cancel_index=None, **fields
):
    plans_df = create_literal_df(
        spark,
        [(cases.order_id(1), stage_seconds, *hold, cancel_index)],
        schemas.ORDER_PLANS_SCHEMA,
    )
    return make_order_tables(spark, (fields, ""))[0], plans_df


def test_planned_durations_apply_team_and_region_multipliers(spark):
    durations_df = schedule.planned_durations(
        *make_orders_and_plans(
            spark, [10, 20, 1_000, 40, 50, 600], team="C", region="West"
        )
    )
    assert sorted(durations_df.drop("order_id").collect()) == [
        (0, "Received", 10, 1.0, 10),
        (1, "Confirmed", 20, 1.0, 20),
        (2, "Processing", 1_000, 3.1, 3_100),
        (3, "Picking", 40, 1.0, 40),
        (4, "Packed", 50, 1.0, 50),
        (5, "Shipped", 600, 1.4, 840),
        (6, "Delivered", None, None, None),
    ]


@pytest.mark.parametrize(
    ("hold_index", "cancel_index", "expected"),
    [
        (
            None,
            None,
            "Received@0 Confirmed@1 Processing@3 Picking@6 Packed@10 Shipped@15 Delivered@21",
        ),
        (
            2,
            None,
            "Received@0 Confirmed@1 Processing@3 Backordered@33 Picking@36 Packed@40 Shipped@45 Delivered@51",
        ),
        (None, 3, "Received@0 Confirmed@1 Processing@3 Picking@6 Cancelled@6"),
        (1, 1, "Received@0 Confirmed@1 Backordered@31 Cancelled@31"),
        (4, 2, "Received@0 Confirmed@1 Processing@3 Cancelled@3"),
    ],
)
def test_projected_logs_with_holds_and_cancellations(
    spark, hold_index, cancel_index, expected
):
    projected_df = schedule.build_projected_log(
        *make_orders_and_plans(
            spark, ONE_TO_SIX_HOURS, (hold_index, 30 * SECONDS_PER_HOUR), cancel_index
        )
    )
    rows = projected_df.orderBy("seq").collect()
    assert [(row.stage, row.timestamp) for row in rows] == [
        row[1:3] for row in cases.make_log_rows(1, expected)
    ]
    note_prefixes = {
        "Backordered": "Delay 30.0 hrs before resuming",
        "Cancelled": "Order cancelled at ",
    }
    assert all(
        (
            row.notes.startswith(note_prefixes[row.stage])
            if row.stage in note_prefixes
            else row.notes is None
        )
        for row in rows
    )


def test_filter_options(spark):
    options_df = get_filter_options(order_fact(*cases.tables(spark))).orderBy(
        "dimension", "position"
    )
    assert [(row.dimension, row.value) for row in options_df.collect()] == [
        *(("date", day) for day in ("2024-01-01", "2024-01-03")),
        *(("priority", tier) for tier in ("Critical", "Expedited", "Standard")),
        ("region", "Midwest"),
        *(("team", f"Team {letter}") for letter in "ABCD"),
    ]


def test_on_time_rate_by_tier(spark):
    expected = [
        ("Critical", 3, 2, 66.7),
        ("Expedited", 2, 1, 50.0),
        ("Standard", 3, 2, 66.7),
        ("Rush", 1, 0, 0.0),
    ]
    assert_same_rows(on_time_rate_by_tier(order_fact(*cases.tables(spark))), expected)


def test_team_bottlenecks(spark):
    tables = make_order_tables(
        spark,
        ({}, "Received@0 Picking@2 Backordered@3 Picking@50 Shipped@54"),
        ({}, "Received@0 Picking@7 Shipped@8"),
        ({}, "Received@0 Picking@90 Cancelled@90"),
        ({"team": "B"}, "Received@0 Picking@0.25"),
    )
    expected = [
        ("Team A", "Received", 2, 4.5, 1),
        ("Team A", "Picking", 3, 2.0, 1),
        ("Team B", "Received", 1, 0.3, 1),
    ]
    assert_same_rows(team_bottlenecks(*tables), expected)


def test_breach_is_not_attributed_to_rework_after_shipping(spark):
    tables = make_order_tables(
        spark,
        (
            {},
            "Received@0 Processing@5 Packed@70 Shipped@80 Picking@90 Shipped@400 Delivered@900",
        ),
        ({}, "Received@0 Backordered@60 Shipped@200"),
        ({}, "Received@0 Packed@70 Shipped@72"),
    )
    expected = [
        ("Team A", "Processing", 1, 0, 50.0),
        ("Team A", "Received", 1, 1, 50.0),
    ]
    assert_same_rows(breach_bottlenecks(*tables), expected)


def test_bottleneck_savings_count_shipping_exactly_at_deadline_as_on_time(spark):
    tables = make_order_tables(
        spark,
        ({"team": "C"}, "Picking@62 Shipped@102"),
        ({"team": "C"}, "Picking@62 Shipped@106 Picking@110 Shipped@300"),
        ({"team": "A"}, "Picking@-5 Shipped@10"),
        ({"team": "B"}, "Picking@0 Packed@20 Shipped@21"),
    )
    assert_same_rows(
        estimate_bottleneck_savings(*tables),
        [
            ("Team C", "Picking", 40.0, 10.0, 2, 2, 1, 63.0),
            ("Team A", "Picking", 10.0, 40.0, 1, 0, 0, 0.0),
            ("Team B", "Picking", 20.0, 40.0, 1, 0, 0, 0.0),
            ("Team B", "Packed", 1.0, None, 1, 0, 0, 0.0),
        ],
    )


def test_missing_stages_are_interpolated_from_typical_team_durations(spark):
    tables = make_order_tables(
        spark,
        ({}, "Packed@0 Shipped@10 Delivered@40"),
        ({}, "Packed@60 Delivered@120"),
        ({"fulfillment_team": None}, "Received@0 Picking@9"),
        ({}, "Packed@5 Delivered@4"),
    )
    assert_same_rows(
        estimate_missing_stages(*tables).drop("order_id"),
        [
            ("Shipped", "Packed", "Delivered", after(75), "Breached"),
            ("Confirmed", "Received", "Picking", after(3), None),
            ("Processing", "Received", "Picking", after(6), None),
            ("Shipped", "Packed", "Delivered", None, None),
        ],
    )


def test_standardization_changes_sla_status_and_is_idempotent(spark, warehouse):
    orders_df, logs_df = make_order_tables(
        spark,
        (
            {"priority": " critical ", "product_category": "food &amp; bev"},
            "shipped@30 shipped@30",
        ),
        ({"priority": "Rush", "region": "West\t"}, "Returned@1 CANCELLED@2"),
    )
    standardized = standardize.standardize(warehouse, orders_df, logs_df)
    impact_df = standardize.compute_standardization_impact(
        orders_df, logs_df, standardized
    ).drop("order_id", "region", "fulfillment_team")
    expected = [
        ("Critical", "Food & Bev", 4, 0, "On-Time", "Breached"),
        ("Rush", "Electronics", 1, 3, "On-Time", None),
    ]
    assert_same_rows(impact_df, expected)
    nonstandard_stages = [
        ("shipped", "Shipped", 2),
        ("Returned", None, 1),
        ("CANCELLED", "Cancelled", 1),
    ]
    assert_same_rows(
        standardized.strays.filter("column = 'stage'").drop("column"),
        nonstandard_stages,
    )
    assert_same_rows(
        standardize.with_standard_spellings(standardized.orders), standardized.orders
    )
