"""Test iterative and approximate algorithms against brute-force reference implementations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from stagewise.analytics import routes as route_analytics
from stagewise.domain import FINAL_STAGES, KNOWN_STAGES, OPEN_STAGES
from stagewise.operators.clipping import sigma_clip
from stagewise.plans import audits, buyers, routes, stages
from stagewise.plans.common_sql import distinct_entries
from stagewise.plans.stages_sql import DWELL_TIMES
from stagewise.schemas import LONG, TEXT, build_schema
from stagewise.sources.tables import create_literal_df
from tests.support import cases
from tests.support.compare import assert_same_rows, fetch_sql_rows

MICROS_PER_HOUR = 3_600_000_000


def get_dwell_times_by_team_stage(data_dir):
    rows = fetch_sql_rows(
        data_dir, f"SELECT team, stage, list(micros) FROM ({DWELL_TIMES}) GROUP BY ALL"
    )
    return {(team, stage): values for team, stage, values in rows}


def reference_sigma_clip(values):
    initial_count, iterations = len(values), 0
    while True:
        n, total = len(values), sum(values)
        scaled_variance = n * sum(value * value for value in values) - total * total
        inliers = [
            value for value in values if (n * value - total) ** 2 <= 9 * scaled_variance
        ]
        if len(inliers) == n:
            return (
                initial_count,
                n,
                iterations,
                total / n,
                math.sqrt(scaled_variance) / n,
            )
        values, iterations = inliers, iterations + 1


def test_sigma_clip_is_exact_across_magnitudes(spark):
    rng = random.Random(2)
    groups = {
        f"1e{power}": [int(rng.paretovariate(1.5) * 10**power) for _ in range(3_000)]
        for power in (1, 5, 10)
    }
    groups |= {
        "on the limit": [7] * 9 + [10**11],
        "past it": [7] * 10 + [8],
        "constant": [10**13 + 1] * 999,
    }
    groups |= {"alone": [3], "negative": [-value for value in groups["1e5"]]}
    df = create_literal_df(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        build_schema(key=TEXT, v=LONG),
    )
    assert_same_rows(
        sigma_clip(df, ["key"], "v"),
        [(key, *reference_sigma_clip(values)) for key, values in groups.items()],
    )


def test_control_limits(spark, data_dir):
    clipped = {
        group: reference_sigma_clip(values)
        for group, values in get_dwell_times_by_team_stage(data_dir).items()
    }
    expected = [
        (*key, *counts, mean / MICROS_PER_HOUR, (mean + 3 * sd) / MICROS_PER_HOUR)
        for key, (*counts, mean, sd) in clipped.items()
    ]
    assert_same_rows(stages.dwell_control_limits(spark, data_dir), expected)


def test_slowdown_factors_solve_least_squares(spark, data_dir):
    fitted = {
        row[:3]: row for row in stages.slowdown_factors(spark, data_dir).collect()
    }
    valid_dwell_sql = f"SELECT stage, team, region, micros FROM ({DWELL_TIMES}) WHERE micros > 0 AND region IS NOT NULL"
    dwell_times = fetch_sql_rows(data_dir, valid_dwell_sql)
    assert sum(row.orders for row in fitted.values()) == len(dwell_times)

    zero_mean_terms = defaultdict(list)
    for stage, team, region, micros in dwell_times:
        fitted_row = fitted[stage, team, region]
        residual = math.log(micros / MICROS_PER_HOUR / fitted_row.fitted_hours)
        zero_mean_terms[stage, "team residual", team].append(residual)
        zero_mean_terms[stage, "region residual", region].append(residual)
        zero_mean_terms[stage, "team factor"].append(math.log(fitted_row.team_factor))
        zero_mean_terms[stage, "region factor"].append(
            math.log(fitted_row.region_factor)
        )
    assert max(abs(np.mean(values)) for values in zero_mean_terms.values()) < 1e-9
    assert len(
        {(r.stage, r.team, round(r.team_factor, 9)) for r in fitted.values()}
    ) == len({k[:2] for k in fitted})


def test_outcome_probabilities_match_markov_chain_limit(spark, data_dir):
    histories = defaultdict(list)
    transition_counts = np.zeros((9, 9))
    for order_id, stage, timestamp in fetch_sql_rows(
        data_dir, f"FROM {distinct_entries()} WHERE stage IN {KNOWN_STAGES}"
    ):
        histories[order_id].append((timestamp, KNOWN_STAGES.index(stage)))
    absorbing_states = [KNOWN_STAGES.index(stage) for stage in FINAL_STAGES]
    for history in map(sorted, histories.values()):
        for (_, source), (_, target) in zip(history, history[1:], strict=False):
            if source in absorbing_states:
                break
            transition_counts[source, target] += 1
    transition_matrix = transition_counts / np.maximum(
        transition_counts.sum(axis=1, keepdims=True), 1
    )
    transition_matrix[absorbing_states, absorbing_states] = 1
    probabilities = np.linalg.matrix_power(transition_matrix, 4096)
    expected = [
        (s, int(transition_counts[i].sum()), *probabilities[i, absorbing_states])
        for i, s in enumerate(KNOWN_STAGES)
        if s in OPEN_STAGES
    ]
    assert_same_rows(routes.stage_outcome_odds(spark, data_dir), expected)


def test_closed_cycle_has_zero_outcome_probability(spark):
    rows = cases.make_log_rows(
        1, "Received@0 Picking@1 Packed@2 Picking@3"
    ) + cases.make_log_rows(2, "Received@0 Delivered@1 Picking@2")
    probabilities = {
        row.stage: row[1:]
        for row in route_analytics.compute_outcome_probabilities(
            cases.tables(spark, logs=rows)[1]
        ).collect()
    }
    assert (
        probabilities["Received"],
        probabilities["Picking"],
        probabilities["Shipped"],
    ) == ((2, 0.5, 0.0), (1, 0.0, 0.0), (0, 0.0, 0.0))


def test_approx_dwell_percentiles_are_within_rank_error(spark, data_dir):
    exact = get_dwell_times_by_team_stage(data_dir)
    rows = stages.approx_dwell_percentiles(spark, data_dir).collect()
    assert {(row.team, row.stage): row.orders for row in rows} == {
        key: len(values) for key, values in exact.items()
    }
    for team, stage, n, *estimates in rows:
        hours = np.array(exact[team, stage]) / MICROS_PER_HOUR
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (hours < estimate).sum() <= (quantile + 0.001) * n + 1
            assert (hours <= estimate).sum() >= (quantile - 0.001) * n - 1


def test_approx_distinct_buyers_are_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """WITH placed AS (
            SELECT region, buyer_name, order_date::DATE AS day FROM raw_orders WHERE buyer_name IS NOT NULL)
        SELECT region, date, count(*) FILTER (day = date), count(DISTINCT buyer_name) FILTER (day = date),
            count(DISTINCT buyer_name) FILTER (day > date - 28), count(DISTINCT buyer_name)
        FROM (SELECT DISTINCT region, day AS date FROM placed) JOIN placed USING (region)
        WHERE day <= date GROUP BY ALL""",
    )
    estimated = buyers.approx_distinct_buyers(spark, data_dir).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3] and min(actual[3:]) >= 1
        assert actual[3:] == pytest.approx(expected[3:], rel=0.04, abs=1)


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    heavy_hitters = audits.approx_heavy_hitters(spark, data_dir).collect()
    for source, table, column in (
        ("log_order", "raw_logs", "order_id"),
        ("order_buyer", "raw_orders", "buyer_name"),
    ):
        exact = dict(
            fetch_sql_rows(
                data_dir,
                f"SELECT {column}, count(*) FROM {table} WHERE {column} NOT NULL GROUP BY ALL",
            )
        )
        total = sum(exact.values())
        reported = {row.value: row for row in heavy_hitters if row.source == source}
        assert {
            value for value, count in exact.items() if count >= 0.002 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert row.total_rows == total and exact[value] >= 0.001 * total
            assert abs(row.estimated_rows - exact[value]) <= 0.00025 * total
