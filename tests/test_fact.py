"""Tests for the standard and extended fact tables and the report against hand-computed results."""

import re
from datetime import date, datetime, timedelta

import pytest

from stagewise.analytics import kpis, report
from stagewise.operators import lifecycle
from stagewise.operators.fact import (
    order_fact,
    order_fact_extended,
    build_order_outcomes,
)
from stagewise.schemas import LONG, TEXT, TIMESTAMP_NTZ, build_schema
from stagewise.sources.scratch import stash
from stagewise.sources.tables import create_literal_df, read_orders_and_logs
from tests.support import cases
from tests.support.compare import assert_same_rows, get_physical_plan

# Order number; hours to confirm, ship and deliver; standard and extended SLA status; bottleneck stage and hours.
EXPECTED = (
    (1, 2.0, 28.0, 76.0, "On-Time", "On-Time", "Shipped", 48.0),
    (2, 1.0, 24.0, 54.0, "On-Time", "On-Time", "Shipped", 30.0),
    (3, 1.0, 24.0, 54.0, "Breached", "Breached", "Shipped", 30.0),
    (4, 2.0, 74.0, 104.0, "Breached", "Breached", "Processing", 62.0),
    (5, 2.0, 73.0, 103.0, "Breached", "Breached", "Confirmed", 48.0),
    (7, 2.0, None, None, "On-Time", None, "Confirmed", 98.0),
    (8, 40.0, 80.0, None, "Breached", "On-Time", "Received", 40.0),
    (9, None, None, None, "On-Time", None, None, None),
    (11, 0.15, 10.0, 90.0, "On-Time", "On-Time", "Packed", 48.0),
)
LEAD_TIME_COLUMNS = (
    "order_id",
    "time_to_confirm_hours",
    "time_to_ship_hours",
    "time_to_deliver_hours",
)
BREACH_FLAGS = {"On-Time": 0, "Breached": 1, None: None}


@pytest.fixture(scope="module")
def fact(spark):
    return stash(order_fact(*cases.tables(spark)))


@pytest.fixture(scope="module")
def extended(spark):
    return stash(order_fact_extended(*cases.tables(spark)))


def test_standard_fact(fact):
    expected = [
        (
            cases.order_id(number),
            *lead_times,
            sla_status,
            BREACH_FLAGS[sla_status],
            stage,
            int(number == 5),
        )
        for number, *lead_times, sla_status, _, stage, _ in EXPECTED
    ]
    assert_same_rows(
        fact.select(
            *LEAD_TIME_COLUMNS,
            "sla_stage",
            "sla_breached",
            "bottleneck_stage",
            "was_backordered",
        ),
        expected,
    )


def test_extended_fact(extended):
    expected = [
        (
            cases.order_id(number),
            *lead_times,
            sla_status,
            BREACH_FLAGS[sla_status],
            stage,
            bottleneck_hours,
        )
        for number, *lead_times, _, sla_status, stage, bottleneck_hours in EXPECTED
    ]
    actual_df = extended.select(
        *LEAD_TIME_COLUMNS,
        "sla_stage",
        "sla_breached",
        "bottleneck_stage",
        "bottleneck_hours",
    )
    assert_same_rows(actual_df, expected)


def test_null_stage_closes_interval_only_in_extended_fact(spark):
    received, picking, packed = cases.make_log_rows(1, "Received@0 Picking@1 Packed@9")
    tables = cases.tables(
        spark, logs=[received, picking, (packed[0], None, *packed[2:])]
    )
    assert order_fact(*tables).first().bottleneck_stage == "Received"
    assert order_fact_extended(*tables).first().bottleneck_stage == "Picking"


def test_cancellation_sorts_after_event_with_same_timestamp(spark):
    cancelled_df = order_fact(*cases.tables(spark), include_cancelled=True).filter(
        "was_cancelled = 1"
    )
    assert_same_rows(
        cancelled_df.select("order_id", "bottleneck_stage"),
        [("ORD-00006", "Confirmed")],
    )
    sequenced_df = lifecycle.sequence_events(cases.tables(spark)[1]).filter(
        "order_id = 'ORD-00006' AND rn > 2"
    )
    assert_same_rows(
        sequenced_df.select("rn", "stage"), [(3, "Processing"), (4, "Cancelled")]
    )


def test_total_active_hours_sums_rounded_active_intervals(spark):
    active_hours = dict(
        lifecycle.build_timeline(cases.tables(spark)[1])
        .select("order_id", "total_active_hours")
        .collect()
    )
    assert [active_hours[cases.order_id(number)] for number in (1, 5, 9, 11)] == [
        76.0,
        97.0,
        None,
        90.01,
    ]


def test_custom_process_handles_special_characters_and_extreme_timestamps(spark):
    idle_stage = "on 'hold' \\ ${env:HOME}"
    done_stage = "fermé"
    process = lifecycle.Process(
        "ticket",
        "state of ticket",
        "at",
        milestones={"done_at": done_stage},
        idle_stages=[idle_stage],
    )
    start = datetime.min
    idle_rows = [
        (1, idle_stage, start + timedelta(days=900 * n, microseconds=n))
        for n in range(4_000)
    ]
    rows = [
        *idle_rows,
        (1, "work", datetime.max - timedelta(hours=2)),
        (1, done_stage, datetime.max),
    ]
    log_df = create_literal_df(
        spark,
        rows,
        build_schema(ticket=LONG, **{"state of ticket": TEXT}, at=TIMESTAMP_NTZ),
    )
    assert lifecycle.build_timeline(log_df, process).collect() == [
        (1, 4_002, datetime.max, 2.0, "work", 2.0)
    ]
    durations_df = (
        lifecycle.build_stage_intervals(log_df, process)
        .filter("rn < 4000")
        .select("to_stage", "hours_in_stage")
    )
    assert durations_df.distinct().collect() == [(idle_stage, 900 * 24.0)]


def test_headline_kpis(fact, extended):
    assert tuple(report.kpis(fact).first()) == (
        9,
        date(2024, 1, 1),
        date(2024, 1, 3),
        55.6,
        11.1,
        80.2,
    )
    assert report.kpis(extended).first().on_time_rate == 57.1
    assert tuple(report.kpis(fact.limit(0)).first()) == (0, None, None, 0.0, 0.0, None)


def test_higher_critical_share_lowers_on_time_rate_through_mix_effect_only(spark):
    priorities_by_month = {
        1: ["Standard"] * 3 + ["Critical"],
        2: ["Standard", "Critical"],
    }
    status_by_priority = {"Standard": "On-Time", "Critical": "Breached"}
    rows = [
        ("A", datetime(2024, month, 1), priority, status_by_priority[priority])
        for month in priorities_by_month
        for priority in priorities_by_month[month]
    ]
    fact = create_literal_df(
        spark,
        rows,
        build_schema(
            fulfillment_team=TEXT,
            order_date=TIMESTAMP_NTZ,
            priority=TEXT,
            sla_stage=TEXT,
        ),
    )
    expected = [
        ("2024-01", 4, 75.0, None, None, None),
        ("2024-02", 2, 50.0, -25.0, -25.0, 0.0),
    ]
    assert_same_rows(kpis.decompose_on_time_rate_change(fact).drop("team"), expected)


def test_cancellation_rate_counts_only_logged_orders(spark):
    rate_df = kpis.cancellation_rate(
        build_order_outcomes(*cases.tables(spark), include_cancelled=True)
    )
    assert tuple(rate_df.first()) == (10, 1, 10.0)


def test_report_summary(fact):
    renamed_df = fact.withColumnRenamed("sla_stage", "sla_status")
    meta, headline_kpis, charts, filters = report.build_report_summary(
        renamed_df, generated_at="then"
    ).first()
    assert meta == ("then", 9, ("2024-01-01", "2024-01-03"))
    assert headline_kpis == (9, 55.6, 11.1, 80.2)
    assert charts.team_ship_time == [
        ("Team C", 77.0),
        ("Team B", 48.5),
        ("Team A", 20.7),
        ("Team D", None),
    ]
    assert charts.daily_volume == [("2024-01-01", 6), ("2024-01-03", 3)]
    assert charts.sla_by_priority == [
        ("Critical", 2, 1),
        ("Expedited", 1, 1),
        ("Standard", 2, 1),
    ]
    assert charts.orders_by_category == [("Electronics", 6), ("Apparel", 3)]
    assert filters.teams == ["Team A", "Team B", "Team C", "Team D"]


def test_report_summary_without_orders(fact):
    charts = (
        report.build_report_summary(fact.filter("order_id = 'none'")).first().charts
    )
    assert charts == (
        [],
        [],
        [("Critical", 0, 0), ("Expedited", 0, 0), ("Standard", 0, 0)],
        [],
    )


def test_fact_plan_has_one_column_pruned_log_scan_and_one_window(spark, sample_dir):
    plan = get_physical_plan(order_fact(*read_orders_and_logs(spark, sample_dir)))
    assert plan.count("raw_logs.parquet") == 1
    assert (
        "ReadSchema: struct<order_id:string,stage:string,timestamp:timestamp_ntz>"
        in plan
    )
    assert len(re.findall(r"^\(\d+\) Window", plan, re.MULTILINE)) == 1
    assert "Python" not in plan


def test_reports_without_bottlenecks_do_not_sort_the_log(spark, sample_dir):
    assert "Window" not in get_physical_plan(
        report.kpis(build_order_outcomes(*read_orders_and_logs(spark, sample_dir)))
    )
