"""Test that bottleneck savings estimation computes exact medians while sorting only the dwell times near them."""

from random import Random
from statistics import median_low

import pytest

from stagewise.analytics import relief
from stagewise.sources.scratch import stash
from tests.support import cases
from tests.support.compare import assert_same_rows


def make_orders_with_picking_times(spark, seconds_by_team):
    """Build order and log DataFrames for synthetic orders that spend the given seconds in Picking and then ship."""
    picking_times = list(
        enumerate(
            (team, seconds)
            for team, durations in seconds_by_team.items()
            for seconds in durations
        )
    )
    orders = [cases.order(number, team=team) for number, (team, _) in picking_times]
    logs = [
        row
        for number, (_, seconds) in picking_times
        for row in cases.make_log_rows(number, f"Picking@0 Shipped@0:0:{seconds}")
    ]
    return cases.tables(spark, orders, logs)


def reference_team_medians(seconds_by_team):
    for team, team_seconds in seconds_by_team.items():
        peer_seconds = [
            seconds
            for other_team, durations in seconds_by_team.items()
            if other_team != team
            for seconds in durations
        ]
        yield f"Team {team}", median_low(team_seconds) / 3600, (
            median_low(peer_seconds) / 3600 if peer_seconds else None
        )


def test_sorts_only_dwell_times_near_medians(spark, monkeypatch):
    seconds = {"A": range(1, 2000, 2), "B": range(2, 2100, 2), "C": range(50, 2200, 3)}
    sorted_row_counts = []
    original_in_order = relief.in_order

    def in_order_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return original_in_order(df, *args, **kwargs)

    monkeypatch.setattr(relief, "in_order", in_order_spy)
    result = relief.estimate_bottleneck_savings(
        *make_orders_with_picking_times(spark, seconds)
    )
    assert_same_rows(
        result.select("team", "team_hours", "peer_hours"),
        reference_team_medians(seconds),
    )
    assert max(sorted_row_counts) < sum(map(len, seconds.values())) / 10


def test_materializes_dwell_times_as_one_row_per_order(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        relief,
        "stash",
        lambda df: materialized_dfs.append(stash(df)) or materialized_dfs[-1],
    )
    relief.estimate_bottleneck_savings(*cases.tables(spark))
    per_order_dfs = [df for df in materialized_dfs if "overdue" in df.columns]
    assert [df.count() for df in per_order_dfs] == [7, 7]


@pytest.mark.parametrize(
    "seconds",
    [
        {"A": [1, 5, 900, 90_000]},
        {"A": [60] * 300, "B": [1, 60, 60, 5000], "C": [59, 60, 61, 61]},
        {
            "A": [1, 2, 3, 1000, 1001, 1002, 1003],
            "B": [1001, 1002, 10**6],
            "C": [0.000001, 1004, 10**5, 10**7],
        },
        {
            team: [Random(team + 99 * n).randint(1, 10**5) for n in range(team % 9 + 1)]
            for team in range(60)
        },
    ],
    ids=["no_peers", "ties", "lopsided", "many_teams"],
)
def test_medians_are_exact_without_broadcast_joins(spark, no_broadcasts, seconds):
    result = relief.estimate_bottleneck_savings(
        *make_orders_with_picking_times(spark, seconds)
    )
    assert_same_rows(
        result.select("team", "team_hours", "peer_hours"),
        reference_team_medians(seconds),
    )


def test_handles_nulls_and_duplicate_rows(spark):
    orders = [
        cases.order(1),
        cases.order(1),
        cases.order(2, team="B"),
        cases.order(3, team="B"),
    ]
    orders += [
        cases.order(4, fulfillment_team=None),
        cases.order(5, order_date=None),
        cases.order(6, order_id=None),
    ]
    logs = [
        row
        for number in (1, 2, 2, 4, 5)
        for row in cases.make_log_rows(number, "Picking@0 Shipped@80")
    ]
    logs += cases.make_log_rows(3, "Shipped@0")
    logs += [
        (None, "Picking", cases.placed_at(1), None, None),
        (cases.order_id(2), "Packed", None, None, None),
    ]
    assert_same_rows(
        relief.estimate_bottleneck_savings(*cases.tables(spark, orders, logs)),
        [
            ("Team A", "Picking", 160.0, 80.0, 2, 2, 1, 80.0),
            ("Team B", "Picking", 80.0, 160.0, 2, 1, 0, 0.0),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        relief.estimate_bottleneck_savings(*cases.tables(spark, [], [])).collect() == []
    )
