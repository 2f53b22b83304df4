"""Test the predictive models on holdout orders against the simple-average baselines they must match or beat."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from stagewise import schemas
from stagewise.models import delivery
from stagewise.models.delivery import DeliveryTime, predict_open_order_eta
from stagewise.models.forecast import backtest_daily_volume, forecast_daily_volume
from stagewise.models.risk import BreachRisk, CancellationRisk
from stagewise.plans import predictions
from stagewise.plans.common_sql import (
    ACTIVE_ORDERS,
    LOG_ORDER,
    SHIPPED_ORDERS,
    exact_hours,
    logged,
)
from stagewise.plans.predictions import HOLDOUT_START
from stagewise.sources.scratch import stash
from stagewise.sources.tables import (
    INPUT_SCHEMAS,
    create_literal_df,
    read_orders_and_logs,
    read_table,
)
from tests.support import cases
from tests.support.compare import assert_same_rows, connect_duckdb, fetch_sql_rows

HOLDOUT_CUTOFF_SQL = f"TIMESTAMP '{HOLDOUT_START}'"
UNSEEN_ORDERS = [
    ("ORD-X", *[None] * 8),
    (
        "ORD-Y",
        "New",
        "Moon",
        "Team Z",
        "Soon",
        "Cheese",
        datetime(1999, 1, 1),
        np.nan,
        -4,
    ),
]


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def history_dir(request, tables_dir):
    return f"{tables_dir}/{request.param}"


def copy_tables_with_orders(data_dir, output_dir, orders_sql):
    """Symlink the input tables into ``output_dir``, replacing ``raw_orders`` with the result of ``orders_sql``."""
    for name in INPUT_SCHEMAS.keys() - {"raw_orders"}:
        (output_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    with connect_duckdb(data_dir) as connection:
        connection.sql(orders_sql).write_parquet(str(output_dir / "raw_orders.parquet"))
    return str(output_dir)


def query_to_pandas(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).df()


def join_labels_and_baseline(predictions_df, data_dir, labelled_sql, group_cols):
    """Join scored orders to their true ``label`` and a baseline: the mean training label for the same group."""
    group_condition = " AND ".join(
        f"t.{name} IS NOT DISTINCT FROM o.{name}" for name in group_cols
    )
    expected = query_to_pandas(
        data_dir,
        f"""WITH labelled AS ({labelled_sql}), training AS (FROM labelled WHERE order_date < {HOLDOUT_CUTOFF_SQL})
        SELECT order_id, label, coalesce(
            (SELECT avg(label) FROM training t WHERE {group_condition}), (SELECT avg(label) FROM training)) AS baseline
        FROM labelled o WHERE order_date >= {HOLDOUT_CUTOFF_SQL}""",
    )
    scored = predictions_df.toArrow().to_pandas()
    assert sorted(scored.order_id) == sorted(expected.order_id)
    return scored.merge(expected, on="order_id")


def assert_saved_model_scores_match(model, spark, data_dir, scored, score_col):
    orders = read_table(spark, data_dir, "raw_orders").union(
        create_literal_df(spark, UNSEEN_ORDERS, schemas.ORDERS_SCHEMA)
    )
    rescored = (
        model.score(orders)
        .select("order_id", score_col)
        .toArrow()
        .to_pandas()
        .set_index("order_id")[score_col]
    )
    assert np.isfinite(rescored).all()
    assert np.allclose(rescored[scored.order_id], scored[score_col])


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_breach_risk(spark, history_dir, warehouse):
    result = predictions.breach_risk_model(spark, history_dir, warehouse.root)
    labelled_sql = f"SELECT *, is_late::INT AS label FROM {SHIPPED_ORDERS}"
    orders = join_labels_and_baseline(
        result, history_dir, labelled_sql, ["priority", "fulfillment_team"]
    )

    assert (orders.breached == orders.label).all() and orders.probability.between(
        0, 1
    ).all()
    assert ((orders.probability - orders.label) ** 2).mean() < (
        (orders.baseline - orders.label) ** 2
    ).mean()
    saved_model = BreachRisk.load(spark, warehouse.location("breach_risk_model"))
    assert_saved_model_scores_match(
        saved_model, spark, history_dir, orders, "probability"
    )


def test_cancellation_risk(spark, history_dir, warehouse):
    result = predictions.cancellation_risk_model(spark, history_dir, warehouse.root)
    labelled_sql = f"SELECT *, was_cancelled AS label FROM {logged()}"
    orders = join_labels_and_baseline(
        result, history_dir, labelled_sql, ["product_category"]
    )

    assert (orders.cancelled == orders.label).all() and orders.probability.between(
        0, 1
    ).all()
    assert compute_roc_auc(orders.label, orders.probability) > compute_roc_auc(
        orders.label, orders.baseline
    )
    saved_model = CancellationRisk.load(
        spark, warehouse.location("cancellation_risk_model")
    )
    assert_saved_model_scores_match(
        saved_model, spark, history_dir, orders, "probability"
    )


def test_delivery_time(spark, history_dir, warehouse):
    result = predictions.delivery_time_model(spark, history_dir, warehouse.root)
    labelled_sql = f"SELECT *, {exact_hours('order_date', 'delivered_at')} AS label FROM {ACTIVE_ORDERS} WHERE label >= 0"
    orders = join_labels_and_baseline(
        result, history_dir, labelled_sql, ["region", "fulfillment_team"]
    )

    assert np.allclose(orders.actual_hours, orders.label)
    assert (orders.predicted_hours - orders.label).abs().mean() < (
        orders.baseline - orders.label
    ).abs().mean()
    assert (orders.promised_hours >= orders.predicted_hours).all() and (
        orders.predicted_hours >= 0
    ).all()
    assert 0.87 < (orders.label <= orders.promised_hours).mean() < 0.95
    saved_model = DeliveryTime.load(spark, warehouse.location("delivery_time_model"))
    assert_saved_model_scores_match(
        saved_model, spark, history_dir, orders, "promised_hours"
    )


def test_open_order_eta(spark, history_dir):
    expected = query_to_pandas(
        history_dir,
        f"""WITH known AS (
            SELECT l.* FROM raw_logs l JOIN raw_orders USING (order_id)
            WHERE order_date < {HOLDOUT_CUTOFF_SQL} AND timestamp < {HOLDOUT_CUTOFF_SQL} AND stage IS NOT NULL),
        arrivals AS (SELECT order_id, min(timestamp) AS arrived FROM raw_logs WHERE stage = 'Delivered' GROUP BY ALL),
        usual AS (
            SELECT stage, avg({exact_hours("entered", "arrived")}) AS to_go
            FROM (SELECT order_id, stage, min(timestamp) AS entered FROM known GROUP BY ALL)
            JOIN arrivals USING (order_id) WHERE arrived < {HOLDOUT_CUTOFF_SQL} GROUP BY stage),
        waiting AS (
            FROM known QUALIFY NOT bool_or(stage IN ('Delivered', 'Cancelled')) OVER (PARTITION BY order_id)
                AND lead(stage) OVER (PARTITION BY order_id ORDER BY {LOG_ORDER}) IS NULL)
        SELECT order_id, stage, {exact_hours("timestamp", HOLDOUT_CUTOFF_SQL)} AS idle, {exact_hours(HOLDOUT_CUTOFF_SQL, "arrived")} AS label,
            greatest(coalesce(to_go, 0) - idle, 0) AS baseline
        FROM waiting LEFT JOIN arrivals USING (order_id) LEFT JOIN usual USING (stage)""",
    )
    result = predictions.open_order_eta(spark, history_dir).toArrow().to_pandas()
    orders = result.merge(expected, on="order_id", how="outer")

    assert (orders.current_stage == orders.stage).all() and (
        orders.predicted_hours >= 0
    ).all()
    assert np.allclose(
        orders[["idle_hours", "actual_hours"]],
        orders[["idle", "label"]],
        equal_nan=True,
    )
    assert (orders.predicted_hours - orders.label).abs().mean() < (
        orders.baseline - orders.label
    ).abs().mean()


def test_models_beat_baselines_with_high_team_cardinality(
    spark, tables_dir, tmp_path, warehouse
):
    many_teams_sql = "SELECT * REPLACE (fulfillment_team || '/' || hash(order_id) % 100 AS fulfillment_team) FROM raw_orders"
    data_dir = copy_tables_with_orders(f"{tables_dir}/sf0.1", tmp_path, many_teams_sql)
    test_breach_risk(spark, data_dir, warehouse)
    test_delivery_time(spark, data_dir, warehouse)
    test_open_order_eta(spark, data_dir)
    vectorizer, _ = BreachRisk.load(
        spark, warehouse.location("breach_risk_model")
    ).regression.stages.stages
    assert len(vectorizer.vocabulary) > 3_600


@pytest.mark.parametrize("days", [5, 7])
def test_eta_with_short_history(spark, sample_dir, tmp_path, days):
    recent_orders_sql = f"FROM raw_orders WHERE order_date >= {HOLDOUT_CUTOFF_SQL} - INTERVAL {days} DAYS"
    test_open_order_eta(
        spark, copy_tables_with_orders(sample_dir, tmp_path, recent_orders_sql)
    )


def test_eta_does_not_leak_events_after_cutoff(spark, awkward_dir):
    orders, logs = read_orders_and_logs(spark, awkward_dir)
    pre_cutoff_logs = logs.where(f"timestamp < timestamp_ntz'{HOLDOUT_START}'")
    full_log_eta, pre_cutoff_eta = (
        predict_open_order_eta(orders, log, HOLDOUT_START).drop("actual_hours")
        for log in (logs, pre_cutoff_logs)
    )
    assert_same_rows(full_log_eta, pre_cutoff_eta)


def test_eta_materializes_long_wait_as_single_row(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        delivery,
        "stash",
        lambda df: materialized_dfs.append(stash(df)) or materialized_dfs[-1],
    )
    histories = ["Received@0", "Received@0 Delivered@40"] * 50
    logs = [
        row
        for number, history in enumerate(histories)
        for row in cases.make_log_rows(number, history)
    ]
    eta_df = predict_open_order_eta(
        *cases.tables(spark, [cases.order(number) for number in range(100)], logs),
        HOLDOUT_START,
    )

    assert eta_df.count() == 50
    assert sum(df.count() for df in materialized_dfs) < 1_000


def test_volume_forecast(spark, history_dir):
    counts = fetch_sql_rows(
        history_dir,
        "SELECT fulfillment_team, order_date::DATE, count(*) FROM raw_orders GROUP BY ALL",
    )
    daily_counts = Counter(
        {(team, day): count for team, day, count in counts if team and day}
    )
    last_date = max(day for _, day in daily_counts)
    rows = predictions.daily_volume_forecast(spark, history_dir).collect()

    expected = []
    for team in {team for team, day in daily_counts if (last_date - day).days >= 14}:
        for days_back in range(14):
            day = last_date - timedelta(days=days_back)
            same_weekdays = [
                last_date - timedelta(days=days_back % 7, weeks=weeks)
                for weeks in range(2, 6)
            ]
            expected.append(
                (
                    team,
                    day,
                    daily_counts[team, day],
                    sum(daily_counts[team, prior_day] for prior_day in same_weekdays)
                    / 4,
                )
            )
    assert_same_rows([row[:4] for row in rows], expected)
    baseline_error, forecast_error = (
        sum(abs(row[column] - row.actual_orders) for row in rows) for column in (3, 4)
    )
    assert forecast_error < 1.05 * baseline_error


def test_forecast_follows_trend_and_ignores_outlier_and_holdout_days(spark):
    trend_counts = [100 + day if day % 7 < 5 else 0 for day in range(84)]
    observed_counts = [*trend_counts[:65], 900, *trend_counts[66:70], *[1] * 14]
    monday = datetime(2024, 1, 1)
    order_rows = [
        ("Team A", monday + timedelta(days=day))
        for day, count in enumerate(observed_counts)
        for _ in range(count)
    ]
    orders = create_literal_df(
        spark,
        order_rows,
        schemas.select_fields(schemas.ORDERS_SCHEMA, "fulfillment_team", "order_date"),
    )
    forecast = [
        row.forecast_orders for row in sorted(backtest_daily_volume(orders).collect())
    ]
    assert forecast == pytest.approx(trend_counts[70:], rel=0.02)


def test_forecast_uses_history_from_thirty_weeks_ago(spark):
    def run_forecast(first_day_count):
        counts = enumerate([first_day_count, *[20] * 209])
        order_rows = [
            ("Team A", datetime(2024, 1, 1) + timedelta(days=day))
            for day, count in counts
            for _ in range(count)
        ]
        orders = create_literal_df(
            spark,
            order_rows,
            schemas.select_fields(
                schemas.ORDERS_SCHEMA, "fulfillment_team", "order_date"
            ),
        )
        return [
            row.forecast_orders
            for row in sorted(forecast_daily_volume(orders).collect())
        ]

    assert run_forecast(20) == pytest.approx([20] * 14) and run_forecast(
        30
    ) != pytest.approx([20] * 14)


def test_upcoming_forecast_matches_backtest(spark, awkward_dir):
    orders = read_table(spark, awkward_dir, "raw_orders")
    backtest_rows = (
        backtest_daily_volume(orders)
        .select("team", "date", "forecast_orders")
        .collect()
    )
    first_date = min(row.date for row in backtest_rows)
    last_date = max(row.date for row in backtest_rows)
    assert_same_rows(
        forecast_daily_volume(orders.where(f"date(order_date) < '{first_date}'")),
        backtest_rows,
    )
    upcoming_rows = predictions.upcoming_volume_forecast(spark, awkward_dir).collect()
    assert {(row.date - last_date).days for row in upcoming_rows} == set(range(1, 15))


@pytest.mark.parametrize(
    "query",
    [
        predictions.breach_risk_model,
        predictions.cancellation_risk_model,
        predictions.delivery_time_model,
    ],
    ids=lambda query: query.__name__,
)
@pytest.mark.parametrize(
    "cut",
    [HOLDOUT_START, datetime(2000, 1, 1)],
    ids=["with history", "without history"],
)
def test_edge_case_orders_get_finite_scores(spark, awkward_dir, query, cut):
    scores = np.array(
        [row[2:] for row in query(spark, awkward_dir, cut=cut).collect()], dtype=float
    )
    assert scores.size and np.isfinite(scores).all() and (scores >= 0).all()


def test_buyer_segments(spark, history_dir):
    rows = predictions.buyer_segments(spark, history_dir).collect()
    features_sql = """SELECT buyer_name, count(*), avg(if(total_units > 0, total_units, 0)),
            avg(if(priority IN ('Critical', 'Expedited'), 1, 0)),
            avg(if(order_id IN (SELECT order_id FROM raw_logs WHERE stage = 'Cancelled'), 1, 0))
        FROM raw_orders WHERE buyer_name IS NOT NULL GROUP BY buyer_name HAVING count(*) >= 5"""
    assert_same_rows(
        [row[:5] for row in rows], fetch_sql_rows(history_dir, features_sql)
    )

    features = np.array(
        [(np.log(row.orders), np.log1p(row.avg_units), *row[3:5]) for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = pd.DataFrame(features).groupby(segments).mean().to_numpy()
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4 and (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert distances.min(axis=1).sum() < 0.65 * (features**2).sum()
