"""Score new and updated orders as they arrive, using the models stored in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from stagewise import schemas
from stagewise.analytics.changes import DELETE, get_latest_changes
from stagewise.models.delivery import DeliveryTime
from stagewise.models.risk import BreachRisk, CancellationRisk
from stagewise.models.store import load_model
from stagewise.operators.fact import build_order_outcomes, shipped_orders
from stagewise.schemas import DOUBLE, LONG, TIMESTAMP_NTZ, select_fields, build_schema
from stagewise.sources.batches import DELETED
from stagewise.sources.warehouse import Warehouse
from stagewise.streaming.live import StreamingJob, held

SCORE_COLUMNS = (
    "breach_probability",
    "cancel_probability",
    "predicted_hours",
    "promised_hours",
)


class OrderScores(StreamingJob):
    """Maintains scores for the latest version of each changed order, even if changes arrive out of order.

    The three models are loaded once, when the job is created, and used for inference only.
    """

    name = "order_scores"
    rereads_batch = False

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._breach = load_model(warehouse, BreachRisk)
        self._cancellation = load_model(warehouse, CancellationRisk)
        self._delivery = load_model(warehouse, DeliveryTime)
        order_schema = select_fields(
            schemas.ORDERS_SCHEMA, "order_id", "priority", "order_date"
        )
        schema = build_schema(
            order_schema,
            changed_at=TIMESTAMP_NTZ,
            change_id=LONG,
            **dict.fromkeys(SCORE_COLUMNS, DOUBLE)
        )
        self.table = self._keyed_table(
            self.name, schema, ["order_id"], desc("changed_at"), desc("change_id")
        )

    def publish(self, rows: DataFrame, batch: int) -> None:
        with held(get_latest_changes(rows)) as changes_df:
            scored_df = self._cancellation.score(changes_df).withColumnRenamed(
                "probability", "cancel_probability"
            )
            scored_df = self._breach.score(scored_df).withColumnRenamed(
                "probability", "breach_probability"
            )
            self.table.write(
                batch,
                self._delivery.score(scored_df).withColumn(
                    DELETED, col("op") == DELETE
                ),
            )

    def read(self) -> DataFrame:
        return self.table.read()


def join_outcomes(scores_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Join scores to the actual ``breached`` label, which is null for unshipped or cancelled orders."""
    outcomes_df = shipped_orders(build_order_outcomes(scores_df, logs_df)).selectExpr(
        "order_id", "sla_breached AS breached"
    )
    return scores_df.select("order_id", "change_id", *SCORE_COLUMNS).join(
        outcomes_df, "order_id", "left"
    )
