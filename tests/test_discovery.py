"""Tests for process discovery and anomaly scoring on synthetic logs with a known process and injected anomalies."""

import math
import random

import pytest

from stagewise.domain import ROUTE
from stagewise.models import discovery
from stagewise.models.anomalies import compute_anomaly_scores
from stagewise.plans import predictions
from stagewise.plans.routes_sql import ROUTE_CONFORMANCE
from stagewise.sources.scratch import stash
from stagewise.sources.tables import read_table
from tests.support import cases
from tests.support.compare import assert_same_rows, fetch_sql_rows


def make_trace(number, stages):
    return cases.make_log_rows(
        number, " ".join(f"{stage}@{hour}" for hour, stage in enumerate(stages))
    )


@pytest.fixture(scope="module")
def model(spark):
    """Discover a process model from a synthetic log.

    The process is Open, then Bill concurrent with a Pick-Pack loop, then Post or Courier, then Close.
    The log also contains noise: one order with thousands of events and one with a one-off stage.
    """
    rng, rows = random.Random(8), []
    for number in range(2, 900):
        stages = ["Pick", "Pack"] * rng.choice([1, 1, 1, 2])
        stages.insert(rng.randint(0, len(stages)), "Bill")
        rows += make_trace(
            number, ["Open", *stages, rng.choice(["Post", "Courier"]), "Close"]
        )
    rows += make_trace(1, ["Close", "Open"] * 2_000) + make_trace(
        900, ["Open", "Typo", "Close"]
    )
    return discovery.discover_process_model(cases.tables(spark, logs=rows)[1])[0]


def test_discovery_detects_choice_loop_and_concurrency(spark, model):
    edges_by_relation = {}
    for row in model.relations().collect():
        edges_by_relation.setdefault(row.relation, set()).add(
            (row.from_stage, row.to_stage)
        )
    assert edges_by_relation == {
        "start": {(None, "Open")},
        "sequence": {
            ("Open", "Pick"),
            ("Open", "Bill"),
            ("Pick", "Pack"),
            ("Post", "Close"),
            ("Courier", "Close"),
        },
        "choice": {
            ("Pack", "Post"),
            ("Pack", "Courier"),
            ("Bill", "Post"),
            ("Bill", "Courier"),
        },
        "loop": {("Pack", "Pick")},
        "concurrent": {("Bill", "Pack"), ("Bill", "Pick")},
        "end": {("Close", None)},
        "noise": {(None, "Close"), ("Close", "Open"), ("Open", "Close"), ("Open", None)}
        | {("Open", "Typo"), ("Typo", "Close")},
    }


def test_replay_scores_unseen_traces(spark, model):
    expected = {
        "Open Pick Pack Pick Pack Pick Bill Pack Post Close": (0, 0, 1.0, True),
        "Open Bill Pick": (0, 0, 1.0, False),
        "Open Pick Pack Post Close": (1, 0, 0.8, True),
        "Open Bill Pick Bill": (1, 0, 0.75, False),
        "Pick Lost": (1, 1, 0.0, False),
    }
    rows = [
        row
        for number, stages in enumerate(expected)
        for row in make_trace(number, stages.split())
    ]
    replay_df = discovery.replay(cases.tables(spark, logs=rows * 2)[1], model)
    actual_df = replay_df.orderBy("order_id").select(
        "forbidden_moves", "unknown_entries", "fitness", "completed"
    )
    assert actual_df.collect() == list(expected.values())


def test_standard_route_orders_fit_discovered_model(spark, sample_dir, warehouse):
    replay_df = predictions.process_model_discovery(spark, sample_dir, warehouse.root)
    fitness = dict(replay_df.select("order_id", "fitness").collect())
    conformance_rows = fetch_sql_rows(
        sample_dir,
        f"SELECT order_id, conforms, len(skipped_stages) FROM ({ROUTE_CONFORMANCE})",
    )
    conforming_checks = [
        fitness[order_id] == 1 for order_id, conforms, _ in conformance_rows if conforms
    ]
    skipped_stage_checks = [
        fitness[order_id] < 1
        for order_id, _, skipped_count in conformance_rows
        if skipped_count
    ]

    assert len(fitness) == len(conformance_rows)
    assert sum(conforming_checks) > 0.99 * len(conforming_checks) and sum(
        skipped_stage_checks
    ) > 0.9 * len(skipped_stage_checks)
    assert {row.relation for row in warehouse.read("process_model").collect()} >= {
        "choice",
        "loop",
        "concurrent",
    }


@pytest.fixture
def large_log(setting):
    """Simulate a large log: model tables stay under the broadcast threshold while event-level tables exceed it."""
    setting("spark.sql.autoBroadcastJoinThreshold", "32k")


def test_discovery_and_replay_stay_within_shuffle_budget(
    spark, sample_dir, large_log, shuffled_bytes
):
    predictions.process_model_discovery(spark, sample_dir).collect()
    assert shuffled_bytes() < 80 * read_table(spark, sample_dir, "raw_logs").count()


def test_replay_counts_first_stage_entry_once_in_long_trace(spark, model):
    rows = make_trace(1, ["Open", *["Bill", "Pick"] * 3_000])
    replay_df = discovery.replay(cases.tables(spark, logs=rows * 2)[1], model)
    assert replay_df.select("entries", "forbidden_moves").collect() == [(6_001, 2_999)]


def test_model_includes_rare_branches(spark, sample_dir):
    transitions = (
        predictions.process_model_relations(spark, sample_dir)
        .filter("relation <> 'noise'")
        .collect()
    )
    assert {transition.to_stage for transition in transitions} >= {
        "Quality Check",
        "Returned",
    }


def test_relation_discovery_stays_within_shuffle_budget(
    spark, sample_dir, large_log, shuffled_bytes
):
    predictions.process_model_relations(spark, sample_dir).collect()
    assert shuffled_bytes() < 65 * read_table(spark, sample_dir, "raw_logs").count()


def test_transitions_are_counted_without_reshuffling_log(spark, shuffled_bytes):
    rows = [row for number in range(5_000) for row in make_trace(number, ROUTE)]
    random.Random(11).shuffle(rows)
    model, _ = discovery.discover_process_model(
        stash(cases.tables(spark, logs=rows)[1])
    )
    assert [transition.orders for transition in model.relations().collect()] == [
        5_000
    ] * 8
    assert shuffled_bytes() < 20 * len(rows)


def test_repeated_and_bidirectional_transitions_count_once_per_order(spark):
    routes = ["Picking Check Picking Check Check Packed"] * 300 + ["Packed"] * 100
    rows = [
        row
        for number, stages in enumerate(routes, start=2)
        for row in make_trace(number, stages.split())
    ]
    rows += make_trace(1, [*["Picking", "Check"] * 2_000, "Packed"])
    model, _ = discovery.discover_process_model(cases.tables(spark, logs=rows * 2)[1])
    expected = [
        (None, "Picking", "start", 301, False),
        (None, "Packed", "start", 100, False),
        ("Picking", "Check", "sequence", 301, True),
        ("Check", "Picking", "loop", 301, True),
        ("Check", "Check", "loop", 300, True),
        ("Check", "Packed", "sequence", 301, False),
        ("Packed", None, "end", 401, False),
    ]
    assert_same_rows(
        model.moves.select("source", "stage", "relation", "orders", "may_repeat"),
        expected,
    )


def test_discovery_handles_600_equally_frequent_stages(spark):
    routes = [[f"Line{line}Step{step}" for step in range(3)] for line in range(200)]
    rows = [
        row for number in range(600) for row in make_trace(number, routes[number % 200])
    ]
    model, replay_df = discovery.discover_process_model(
        cases.tables(spark, logs=rows)[1]
    )
    assert_same_rows(
        model.relations().groupBy("relation").count(),
        [("start", 200), ("sequence", 400), ("end", 200)],
    )
    assert replay_df.filter("fitness = 1 AND completed").count() == 600


def test_detects_anomaly_among_300_teams_with_different_baselines(spark):
    rng, orders, logs = random.Random(10), [], []
    for number in range(300 * 32):
        team = number % 300
        hours = 1.02**team * rng.uniform(0.9, 1.1) * (8 if number == 30 else 1)
        orders.append(cases.order(number, team=team))
        logs += cases.make_log_rows(number, f"Picking@0 Shipped@{hours}")
    top_anomaly = (
        compute_anomaly_scores(*cases.tables(spark, orders, logs))
        .orderBy("anomaly_score", ascending=False)
        .first()
    )
    assert (top_anomaly.order_id, top_anomaly.main_reason) == (
        cases.order_id(30),
        "time in Picking",
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng = random.Random(9)

    def make_order_with_logs(
        number,
        units=None,
        price=100,
        picking_factor=1,
        route=("Received", "Picking", "Shipped", "Delivered"),
    ):
        units = units or round(rng.lognormvariate(5, 0.8))
        hour, events = 0, []
        for stage in route:
            events.append(f"{stage}@{hour}")
            hour += rng.uniform(4, 8) * (picking_factor if stage == "Picking" else 1)
        order_value = units * price * rng.uniform(0.9, 1.1)
        return cases.order(
            number, total_units=units, order_value_usd=order_value
        ), cases.make_log_rows(number, " ".join(events))

    anomalies = [
        make_order_with_logs(1, picking_factor=40),
        make_order_with_logs(2, units=35, price=1_900),
        make_order_with_logs(3, route=("Delivered", "Received")),
    ]
    orders, logs = zip(
        *anomalies,
        *(make_order_with_logs(number) for number in range(4, 1_500)),
        strict=True,
    )
    scores = compute_anomaly_scores(
        *cases.tables(spark, orders, [row for rows in logs for row in rows])
    ).collect()

    top_anomaly_reasons = {
        row.order_id: row.main_reason
        for row in sorted(scores, key=lambda row: -row.anomaly_score)[:5]
    }
    assert top_anomaly_reasons["ORD-00001"] == "time in Picking"
    assert top_anomaly_reasons["ORD-00002"] in ("units", "value")
    assert top_anomaly_reasons["ORD-00003"] == "route"


def test_every_order_gets_a_finite_anomaly_score(spark, data_dir):
    scores = predictions.order_anomaly_scores(spark, data_dir).collect()
    assert sorted((row.order_id,) for row in scores) == sorted(
        fetch_sql_rows(data_dir, "SELECT order_id FROM raw_orders")
    )
    assert all(0 <= row.anomaly_score < math.inf for row in scores)
