"""Regression on *traits*: categorical features and feature crosses encoded as strings like ``region=West``.

Training data is pre-aggregated to one weighted row per distinct feature set. The input is therefore
scanned once, and the solver iterates over a table whose size depends on feature cardinality, not on
row count. No features are pruned: the vectors are sparse and L-BFGS memory is linear in the number of features.
Null is treated as its own category, and unseen features are ignored.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, floor, signum

from stagewise.schemas import DOUBLE, TEXT_ARRAY, build_schema
from stagewise.sources.scratch import stash_measured
from stagewise.sources.tables import create_literal_df

# L2 regularization strength, as the number of pseudo-observations shrinking each coefficient towards zero.
SHRINKAGE_ROWS = 20

_CELL_SCHEMA = build_schema(traits=TEXT_ARRAY, label=DOUBLE, weight=DOUBLE)
_PROBABILITY_COL = "class_chances"
_MAX_FEATURES = 2**31 - 1
# Reaching maxIter raises an error instead of returning an unconverged model.
_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "tol": 1e-6,
    "maxIter": 5_000,
}


def traits(*feature_specs: str | tuple[str, ...]) -> Column:
    """Build an array with one feature string per column, or tuple of crossed columns, in ``feature_specs``."""
    col_groups = [(spec,) if isinstance(spec, str) else spec for spec in feature_specs]
    concat_args = [
        ", ".join(f"'{name}=' || coalesce(string({name}), '?')" for name in names)
        for names in col_groups
    ]
    return array(*(expr(f"concat_ws('&', {args})") for args in concat_args))


def log2_bucket(col_name: str) -> Column:
    """Bucket a value by its truncated base-2 logarithm. Returns null unless the value is positive and finite."""
    return expr(f"try_cast(log2({col_name}) AS int)")


def _to_millionths(value: Column) -> Column:
    """Scale to whole millionths, rounding half away from zero. The doubles sum exactly to 2**53 and never overflow."""
    return signum(value) * floor(F.abs(value) * 1e6 + 0.5)


@dataclass(frozen=True)
class TraitModel:
    """A fitted L2-regularized regression that maps the ``traits`` column to a ``prediction``."""

    stages: PipelineModel

    @classmethod
    def fit_probability(cls, train_df: DataFrame) -> "TraitModel":
        """Fit a logistic regression on a binary (0 or 1) ``label``."""
        weighted_df = train_df.groupBy("traits", "label").agg(
            count("*").alias("weight")
        )
        estimator = LogisticRegression(
            probabilityCol=_PROBABILITY_COL,
            predictionCol="",
            rawPredictionCol="",
            **_SOLVER_PARAMS,
        )
        # A row's Fisher information in logistic regression is at most a quarter of that in least squares.
        return cls._fit(
            weighted_df, estimator, SHRINKAGE_ROWS / 4, neutral_labels=(0.0, 1.0)
        )

    @classmethod
    def fit_amount(
        cls, train_df: DataFrame, traits_expr: Column | None = None
    ) -> "TraitModel":
        """Fit a linear regression on a numeric ``label``, weighted by the ``weight`` column if present.

        Instead of ``traits``, ``train_df`` may contain just the input columns of ``traits_expr``. The feature strings
        are then built once per distinct combination of values rather than once per row.
        """
        weight_sql = "weight" if "weight" in train_df.columns else "1"
        # Fixed-point sums (in millionths) are independent of row order and much cheaper than decimal sums.
        label_sum, weight_sum = (
            F.sum(_to_millionths(expr(term)))
            for term in (f"label * {weight_sql}", weight_sql)
        )
        if traits_expr is not None:
            grouped = train_df.groupBy(*train_df.drop("label", "weight").columns)
            train_df = grouped.agg(
                label_sum.alias("total"), weight_sum.alias("mass")
            ).withColumn("traits", traits_expr)
            label_sum = F.sum("total")
            weight_sum = F.sum("mass")
        label_sum = label_sum / 1e6
        weight_sum = weight_sum / 1e6
        weighted_df = train_df.groupBy("traits").agg(
            (label_sum / weight_sum).alias("label"), weight_sum.alias("weight")
        )
        return cls._fit(
            weighted_df,
            LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS),
            SHRINKAGE_ROWS,
            neutral_labels=(0.0,),
        )

    @classmethod
    def load(cls, path: str) -> "TraitModel":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.stages.save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Score ``df``, replacing its ``traits`` column with ``prediction``."""
        scored = self.stages.transform(df)
        if _PROBABILITY_COL in scored.columns:
            scored = scored.withColumn(
                "prediction", vector_to_array(col(_PROBABILITY_COL))[1]
            )
        return scored.drop("traits", "features", _PROBABILITY_COL)

    @classmethod
    def _fit(
        cls,
        weighted_df: DataFrame,
        estimator: LogisticRegression | LinearRegression,
        shrinkage: float,
        neutral_labels: tuple[float, ...],
    ) -> "TraitModel":
        # Neutral pseudo-observations keep the fit well defined when the input is empty or all labels are equal.
        neutral_df = create_literal_df(
            weighted_df.sparkSession,
            [(["neutral"], label, 0.5) for label in neutral_labels],
            _CELL_SCHEMA,
        )
        sorted_df = (
            neutral_df.unionByName(weighted_df)
            .repartition("traits")
            .sortWithinPartitions("traits", "label")
        )
        weighted_df, metrics = stash_measured(sorted_df, rows=F.sum("weight"))
        vectorizer = CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_MAX_FEATURES
        ).fit(weighted_df)
        model = estimator.setRegParam(shrinkage / metrics["rows"]).fit(
            vectorizer.transform(weighted_df)
        )
        if model.summary.totalIterations >= estimator.getMaxIter():
            raise ArithmeticError(
                f"The regression on {len(vectorizer.vocabulary)} traits did not converge."
            )
        # Clear the training summary: it references the SparkSession, which cannot be serialized to executors.
        model._java_obj.setSummary(weighted_df.sparkSession._jvm.scala.Option.empty())
        return cls(PipelineModel([vectorizer, model]))
