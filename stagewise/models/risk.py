"""Risk models that score a new order using only the fields known when it is placed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, nullif

from stagewise.functions.text import normalize_name
from stagewise.models.traits import TraitModel, log2_bucket, traits
from stagewise.operators.skew import lookup_join
from stagewise.schemas import DOUBLE, TEXT, build_schema
from stagewise.sources.scratch import stash, stash_measured
from stagewise.sources.tables import create_literal_df

_CATEGORY_RATES_SCHEMA = build_schema(category=TEXT, rate=DOUBLE)
_BUYER_LIFTS_SCHEMA = build_schema(buyer=TEXT, lift=DOUBLE)
_ANY_CATEGORY = "any"


def with_order_features(orders: DataFrame) -> DataFrame:
    """Add a ``traits`` column of features that affect fulfillment speed and are known at order time."""
    derived_cols = {
        "weekend": expr("weekday(order_date) >= 5"),
        "units_class": log2_bucket("total_units"),
        "value_class": log2_bucket("order_value_usd"),
    }
    base_features = (
        "priority",
        "fulfillment_team",
        "region",
        "product_category",
        *derived_cols,
    )
    priority_crosses = [
        ("priority", name)
        for name in ("fulfillment_team", "region", "product_category", "weekend")
    ]
    features = traits(
        *base_features,
        *priority_crosses,
        ("priority", "units_class"),
        ("fulfillment_team", "region"),
    )
    return (
        orders.withColumns(derived_cols)
        .withColumn("traits", features)
        .drop(*derived_cols)
    )


@dataclass(frozen=True)
class BreachRisk:
    """Model of the probability that an order breaches its shipping SLA."""

    regression: TraitModel

    @classmethod
    def fit(cls, shipped_orders: DataFrame) -> "BreachRisk":
        """Fit the model on shipped orders, using ``sla_breached`` as the label."""
        train_df = with_order_features(shipped_orders).selectExpr(
            "traits", "sla_breached AS label"
        )
        return cls(TraitModel.fit_probability(train_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BreachRisk":
        """Load a model written by :meth:`save`."""
        return cls(TraitModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.regression.save(path)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the predicted breach ``probability`` to ``orders``."""
        return self.regression.predict(with_order_features(orders)).withColumnRenamed(
            "prediction", "probability"
        )


@dataclass(frozen=True)
class CancellationRisk:
    """Model of an order's cancellation probability: its category's base rate, scaled by its buyer's lift.

    Buyer cardinality grows with the data, so the model is two tables rather than a weight vector. A buyer's *lift*
    is the ratio of observed to expected cancellations for their category mix. A gamma prior shrinks it towards 1,
    so a single cancellation does not mark a new buyer as high risk. Buyers are keyed by normalized name.
    """

    category_rates: DataFrame
    buyer_lifts: DataFrame

    @classmethod
    def fit(
        cls, orders: DataFrame, prior_orders: int = 50, prior_cancellations: float = 1.0
    ) -> "CancellationRisk":
        """Fit the model on orders, using ``was_cancelled`` as the label."""
        counts, metrics = stash_measured(
            _with_risk_keys(orders)
            .groupBy("buyer", "category")
            .agg(count("*").alias("orders"), F.sum("was_cancelled").alias("cancelled")),
            rate=expr(
                "(zeroifnull(sum(cancelled)) + 1) / (zeroifnull(sum(orders)) + 2)"
            ),
        )
        smoothed_rate = (F.sum("cancelled") + prior_orders * metrics["rate"]) / (
            F.sum("orders") + prior_orders
        )
        global_rate_df = create_literal_df(
            orders.sparkSession,
            [(_ANY_CATEGORY, metrics["rate"])],
            _CATEGORY_RATES_SCHEMA,
        )
        rates = stash(
            counts.groupBy("category")
            .agg(smoothed_rate.alias("rate"))
            .unionByName(global_rate_df)
        )
        lift = (F.sum("cancelled") + prior_cancellations) / (
            expr("sum(orders * rate)") + prior_cancellations
        )
        return cls(
            rates,
            stash(
                lookup_join(counts, rates, "category")
                .groupBy("buyer")
                .agg(lift.alias("lift"))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CancellationRisk":
        """Load a model written by :meth:`save`."""
        return cls(
            spark.read.schema(_CATEGORY_RATES_SCHEMA).parquet(f"{path}/category_rates"),
            spark.read.schema(_BUYER_LIFTS_SCHEMA).parquet(f"{path}/buyer_lifts"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.category_rates.write.parquet(f"{path}/category_rates")
        self.buyer_lifts.write.parquet(f"{path}/buyer_lifts")

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the predicted cancellation ``probability`` to ``orders``."""
        global_rate = (
            self.category_rates.filter(col("category") == _ANY_CATEGORY)
            .select("rate")
            .scalar()
        )
        orders_with_rates = lookup_join(
            _with_risk_keys(orders), self.category_rates, "category", "left"
        )
        return (
            lookup_join(orders_with_rates, self.buyer_lifts, "buyer", "left")
            .withColumns(
                {
                    "rate": coalesce("rate", global_rate),
                    "lift": expr("coalesce(lift, 1)"),
                }
            )
            .select(
                *orders.columns,
                expr("rate * lift / (rate * lift + 1 - rate) AS probability"),
            )
        )


def _with_risk_keys(orders: DataFrame) -> DataFrame:
    buyer_key = coalesce(nullif(normalize_name("buyer_name"), lit("")), "buyer_name")
    return orders.withColumns(
        {"buyer": buyer_key, "category": traits("product_category")[0]}
    )
