"""Delivery time prediction, both at order placement and for orders in progress.

Both models are fitted on the square root of the hours. This dampens the long tail of delayed orders, so the
squared prediction is close to the median, which minimizes absolute error.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    floor,
    greatest,
    isnull,
    lead,
    lit,
    sqrt,
)

from stagewise.domain import DELIVERED, FINAL_STAGES
from stagewise.functions.times import add_hours, exact_hours, moment
from stagewise.models.risk import with_order_features
from stagewise.models.traits import TraitModel, traits
from stagewise.operators.lifecycle import entries, first_entry, build_steps
from stagewise.operators.skew import lookup_join
from stagewise.schemas import DOUBLE, build_schema
from stagewise.sources.scratch import stash

_MARGINS_SCHEMA = build_schema(typical=DOUBLE, safe=DOUBLE)
_IDLE_BUCKET_EXPR = "floor(2 * log2(1 + idle_hours / 12))"
_SNAPSHOT_INTERVAL_HOURS = 12
_ORDER_FEATURES = ("fulfillment_team", "region", "priority")
_EXPLODE_SNAPSHOTS_EXPR = "explode(sequence(nearest, beyond - 1)) AS steps_back"


@dataclass(frozen=True)
class DeliveryTime:
    """Model that predicts a new order's typical delivery time and a conservative time to promise, in hours.

    ``margins`` is a single row of training residual quantiles, added to the raw prediction to get the two estimates.
    """

    regression: TraitModel
    margins: DataFrame

    @classmethod
    def fit(cls, delivered: DataFrame, promise_quantile: float = 0.9) -> "DeliveryTime":
        """Fit the model on delivered orders with non-negative ``actual_hours``."""
        training_df = with_order_features(delivered).selectExpr(
            "traits", "sqrt(actual_hours) AS label"
        )
        regression = TraitModel.fit_amount(training_df)
        residual_quantiles = f"percentile_approx(label - prediction, array(0.5, {promise_quantile}), 1000)"
        margins_df = regression.predict(training_df).selectExpr(
            f"zeroifnull({residual_quantiles}[0]) AS typical",
            f"zeroifnull({residual_quantiles}[1]) AS safe",
        )
        return cls(regression, stash(margins_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DeliveryTime":
        """Load a model written by :meth:`save`."""
        return cls(
            TraitModel.load(f"{path}/regression"),
            spark.read.schema(_MARGINS_SCHEMA).parquet(f"{path}/margins"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(f"{path}/regression")
        self.margins.write.parquet(f"{path}/margins")

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_hours`` and ``promised_hours`` to ``orders``."""
        margins = self.margins.first()
        estimates = {
            "predicted_hours": _prediction_to_hours(margins.typical),
            "promised_hours": _prediction_to_hours(margins.safe),
        }
        return (
            self.regression.predict(with_order_features(orders))
            .withColumns(estimates)
            .drop("prediction")
        )


def predict_open_order_eta(
    orders: DataFrame, logs: DataFrame, as_of: datetime
) -> DataFrame:
    """Predict the hours until delivery for every order open at ``as_of``, using only data available by then.

    The model is trained on historical snapshots of each order at 12-hour intervals, labeled with the remaining time.
    Recent snapshots are right-censored (only the fastest orders have arrived), so each example is weighted by the
    inverse probability that its outcome is observed by now. An unseen state falls back to the mean of its stage.
    ``actual_hours`` is populated if the log contains a later delivery.
    """
    now = moment(as_of)
    placed_df = orders.filter(col("order_date") < now).select(
        "order_id", *_ORDER_FEATURES
    )
    outcomes_df = stash(placed_df.join(_get_order_end_times(logs), "order_id", "left"))
    intervals_df = stash(
        lookup_join(
            _get_snapshot_intervals(entries(logs).filter(col("timestamp") < now), now),
            outcomes_df,
            "order_id",
        )
        .withColumn(
            "nearest", greatest("nearest", _get_snapshot_index("ended_at", now))
        )
        .withColumn(
            "is_current",
            col("is_last") & (isnull("ended_at") | (col("ended_at") >= now)),
        )
        .filter("nearest < beyond OR is_current")
        .drop("is_last", "ended_at")
    )

    history_df = intervals_df.filter("nearest < beyond")
    labeled_snapshots_df = (
        history_df.filter(col("delivered_at") < now)
        .selectExpr("*", _EXPLODE_SNAPSHOTS_EXPR)
        .withColumn(
            "asked_at", add_hours(now, -_SNAPSHOT_INTERVAL_HOURS * col("steps_back"))
        )
        .withColumn("idle_hours", exact_hours("entered_at", "asked_at"))
        .withColumns(
            {
                "idle": expr(_IDLE_BUCKET_EXPR),
                "hours": exact_hours("asked_at", "delivered_at"),
            }
        )
        .withColumn("steps_back", floor(col("hours") / _SNAPSHOT_INTERVAL_HOURS) + 1)
    )
    weighted_df = lookup_join(
        labeled_snapshots_df,
        stash(_compute_censoring_weights(history_df)),
        "steps_back",
    )
    training_df = weighted_df.select(
        "current_stage",
        "idle",
        *_ORDER_FEATURES,
        sqrt("hours").alias("label"),
        "weight",
    )

    open_orders_df = intervals_df.filter("is_current").withColumn(
        "idle_hours", exact_hours("entered_at", now)
    )
    features_df = open_orders_df.withColumn("idle", expr(_IDLE_BUCKET_EXPR)).select(
        "*", _build_progress_features()
    )
    return (
        TraitModel.fit_amount(training_df, _build_progress_features())
        .predict(features_df)
        .select(
            "order_id",
            "current_stage",
            "idle_hours",
            exact_hours(now, "delivered_at").alias("actual_hours"),
            _prediction_to_hours(0.0).alias("predicted_hours"),
        )
    )


def _get_order_end_times(logs: DataFrame) -> DataFrame:
    """Return the end and delivery timestamps of each order that reaches a final stage, using the full log."""
    final_entries_by_order = (
        entries(logs).filter(col("stage").isin(*FINAL_STAGES)).groupBy("order_id")
    )
    return final_entries_by_order.agg(
        F.min("timestamp").alias("ended_at"),
        first_entry(DELIVERED).alias("delivered_at"),
    )


def _get_snapshot_index(time: str, now: Column) -> Column:
    """Return the index, counting back from ``now``, of the latest snapshot at or before ``time``."""
    return ceil(exact_hours(time, now) / _SNAPSHOT_INTERVAL_HOURS)


def _get_snapshot_intervals(logs: DataFrame, now: Column) -> DataFrame:
    """Return the intervals spent in non-final stages that are their order's last or contain a snapshot time.

    Each row covers the order's snapshots from index ``nearest`` (inclusive) to ``beyond`` (exclusive).
    """
    return stash(
        build_steps(logs)
        .filter(~col("from_stage").isin(*FINAL_STAGES))
        .select(
            "order_id",
            col("from_stage").alias("current_stage"),
            "entered_at",
            isnull("exited_at").alias("is_last"),
            greatest(_get_snapshot_index("exited_at", now), lit(1)).alias("nearest"),
            _get_snapshot_index("entered_at", now).alias("beyond"),
        )
        .filter("is_last OR nearest < beyond")
    )


def _compute_censoring_weights(intervals_df: DataFrame) -> DataFrame:
    """Compute the inverse probability of censoring weight for each remaining time, measured in ``steps_back``.

    A remaining time is only observable from snapshots at least that old, so its weight is the total snapshot count
    divided by the count of those. The windows run in a single task, as there is only one row per snapshot time.
    """
    cumulative_window = Window.orderBy(desc("steps_back")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_index = lead("steps_back", default=0).over(Window.orderBy(desc("steps_back")))
    weight = F.sum("count").over(Window.partitionBy()) / F.sum("count").over(
        cumulative_window
    )
    snapshots_df = (
        intervals_df.groupBy("nearest", "beyond")
        .count()
        .selectExpr(_EXPLODE_SNAPSHOTS_EXPR, "count")
    )
    counts_df = snapshots_df.groupBy("steps_back").agg(F.sum("count").alias("count"))
    weights_df = counts_df.withColumns({"weight": weight, "nearer": next_index})
    return weights_df.selectExpr(
        "explode(sequence(nearer + 1, steps_back)) AS steps_back", "weight"
    )


def _build_progress_features() -> Column:
    stage_interactions = [
        ("current_stage", name) for name in ("idle", *_ORDER_FEATURES)
    ]
    idle_interactions = [
        ("current_stage", "idle", name) for name in ("fulfillment_team", "region")
    ]
    return traits(
        "current_stage", "region", *stage_interactions, *idle_interactions
    ).alias("traits")


def _prediction_to_hours(margin: float) -> Column:
    return F.pow(greatest(col("prediction") + margin, lit(0.0)), 2)
