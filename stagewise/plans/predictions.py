"""Fit models on the stored tables. Predictive models train on earlier orders and score a time-based holdout set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stagewise import schemas
from stagewise.functions.times import exact_hours, moment
from stagewise.models import delivery, discovery
from stagewise.models.anomalies import compute_anomaly_scores
from stagewise.models.forecast import backtest_daily_volume, forecast_daily_volume
from stagewise.models.risk import BreachRisk, CancellationRisk
from stagewise.models.segments import build_buyer_profiles, segment_buyers
from stagewise.models.store import save_models
from stagewise.operators.fact import build_order_outcomes, shipped_orders
from stagewise.sources.scratch import stash
from stagewise.sources.tables import read_orders_and_logs, read_table
from stagewise.sources.warehouse import Warehouse

HOLDOUT_START = datetime(2024, 5, 15)


def breach_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime = HOLDOUT_START,
) -> DataFrame:
    """Fit and save the breach risk model, then score shipped orders placed at or after ``cut``."""
    shipped = shipped_orders(
        build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    )
    training, holdout = _split_train_holdout(shipped, "sla_breached", cut)
    model = BreachRisk.fit(training)
    save_models(Warehouse.at(spark, out_dir), model)
    return model.score(holdout).selectExpr(
        "order_id", "sla_breached AS breached", "probability"
    )


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime = HOLDOUT_START,
) -> DataFrame:
    """Fit and save the cancellation risk model, then score logged orders placed at or after ``cut``."""
    outcomes = build_order_outcomes(
        *read_orders_and_logs(spark, data_dir), include_cancelled=True
    )
    training, holdout = _split_train_holdout(outcomes, "was_cancelled", cut)
    model = CancellationRisk.fit(training)
    save_models(Warehouse.at(spark, out_dir), model)
    return model.score(holdout).selectExpr(
        "order_id", "was_cancelled AS cancelled", "probability"
    )


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut: datetime = HOLDOUT_START,
) -> DataFrame:
    """Fit and save the delivery time model, then score delivered orders placed at or after ``cut``."""
    outcomes = build_order_outcomes(*read_orders_and_logs(spark, data_dir))
    labelled = outcomes.withColumn(
        "actual_hours", exact_hours("order_date", "delivered_at")
    )
    training, holdout = _split_train_holdout(
        labelled.filter("actual_hours >= 0"), "actual_hours", cut
    )
    model = delivery.DeliveryTime.fit(training)
    save_models(Warehouse.at(spark, out_dir), model)
    return model.score(holdout).select(
        "order_id", "actual_hours", "predicted_hours", "promised_hours"
    )


def open_order_eta(
    spark: SparkSession, data_dir: str, cut: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the remaining hours to delivery for orders that were open at ``cut``."""
    return delivery.predict_open_order_eta(
        *read_orders_and_logs(spark, data_dir), as_of=cut
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each team's daily order volume forecast on the last two weeks, training on the preceding days."""
    return backtest_daily_volume(read_table(spark, data_dir, "raw_orders"))


def upcoming_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's daily order volume for the two weeks after the last order date, to plan staffing."""
    return forecast_daily_volume(read_table(spark, data_dir, "raw_orders"))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular buyers into four segments by frequency, order size, urgency and cancellations."""
    return segment_buyers(build_buyer_profiles(*read_orders_and_logs(spark, data_dir)))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a combined anomaly score for each order from its route, stage durations, size and value."""
    return compute_anomaly_scores(*read_orders_and_logs(spark, data_dir))


def process_model_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Discover the process model, save it as the ``process_model`` table, and replay every order against it."""
    model, replay_results = discovery.discover_process_model(
        read_table(spark, data_dir, "raw_logs")
    )
    Warehouse.at(spark, out_dir).replace("process_model", model.relations())
    return replay_results


def process_model_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relations of the discovered process model: sequences, choices, loops, concurrency and noise."""
    model, _ = discovery.discover_process_model(read_table(spark, data_dir, "raw_logs"))
    return model.relations()


def _split_train_holdout(
    orders: DataFrame, label_col: str, cut: datetime
) -> tuple[DataFrame, DataFrame]:
    labelled = stash(orders.select(*schemas.ORDERS_SCHEMA.names, label_col))
    is_before_cutoff = col("order_date") < moment(cut)
    return labelled.filter(is_before_cutoff), labelled.filter(~is_before_cutoff)
