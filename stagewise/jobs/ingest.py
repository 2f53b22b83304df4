"""Fault-tolerant CSV ingestion: records are parsed individually and bad ones are quarantined without failing the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct
from pyspark.sql.types import StructType

from stagewise import schemas
from stagewise.functions.csv_fields import parse_value, split_record, unquote
from stagewise.operators.fact import order_fact
from stagewise.sources.parallel import side_by_side
from stagewise.sources.scratch import stash
from stagewise.sources.warehouse import FACT_TABLE, WriteResult, Warehouse

LANDED_ORDERS_TABLE = "landed_orders"
LANDED_LOGS_TABLE = "landed_logs"
QUARANTINED_RECORDS_TABLE = "quarantined_records"
QUARANTINED_FACT_TABLE = "quarantined_fact_rows"


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV records into the typed columns of ``schema`` plus a ``status``, skipping headers and empty records.

    The status is ``malformed`` if the record has invalid quoting or the wrong field count; all parsed columns are
    then null. It is ``bad_value`` if a non-empty field cannot be parsed; that field becomes null.
    Otherwise it is ``ok``.
    """
    fields = col("fields")
    # Predicate pushdown would inline a plain column's expression into a later filter for every field reference,
    # splitting each record dozens of times. Filters on a generator's output are not pushed below it.
    split_once = explode(array(split_record("record_text", len(schema))))
    raw_fields_df = (
        records.filter(~col("record_text").isin("", ",".join(schema.names)))
        .withColumn("fields", split_once)
        .withColumns(
            {
                f"{name}_text": unquote(fields[index])
                for index, name in enumerate(schema.names)
            }
        )
    )
    typed_df = raw_fields_df.withColumns(
        {
            field.name: parse_value(f"{field.name}_text", field.dataType)
            for field in schema
        }
    )
    has_bad_value = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in schema.names
    )
    status = f"CASE WHEN fields IS NULL THEN 'malformed' WHEN {has_bad_value} THEN 'bad_value' ELSE 'ok' END"
    return typed_df.selectExpr(*records.columns, f"{status} AS status", *schema.names)


def land_records(
    warehouse: Warehouse, table: str, records: DataFrame, schema: StructType
) -> WriteResult:
    """Overwrite ``table`` with the parsed records, keeping ``record_text`` only where the status is not ``ok``."""
    return warehouse.replace(
        table,
        _clear_accepted_record_text(parse_records(records, schema), "status = 'ok'"),
    )


def refresh_with_quarantine(
    warehouse: Warehouse, order_records: DataFrame, log_records: DataFrame
) -> WriteResult:
    """Rebuild the fact table from raw feeds, and overwrite both quarantine tables with the rejected rows and reasons.

    Quarantines unparseable records, records without an order id, orders superseded by a later record, and
    fact rows that shipped before they were ordered.
    """
    spark = warehouse.spark
    orders, logs = side_by_side(
        spark,
        lambda: stash(_with_rejection_reason(order_records, schemas.ORDERS_SCHEMA)),
        lambda: stash(
            _clear_accepted_record_text(
                _with_rejection_reason(log_records, schemas.LOGS_SCHEMA),
                "reason IS NULL",
            )
        ),
    )
    valid_orders = orders.filter("reason IS NULL")
    latest_record = F.max(struct("record_id", *schemas.ORDERS_SCHEMA.names)).alias(
        "newest"
    )
    latest_orders = (
        valid_orders.groupBy("order_id").agg(latest_record).select("newest.*")
    )
    superseded = valid_orders.join(latest_orders, "record_id", "left_anti").withColumn(
        "reason", lit("superseded")
    )
    quarantined_records = _select_quarantined_records(
        "orders", orders.unionByName(superseded)
    ).unionByName(_select_quarantined_records("logs", logs))

    fact = stash(order_fact(latest_orders, logs.filter("reason IS NULL")))
    quarantined_facts = fact.filter("time_to_ship_hours < 0").withColumn(
        "reason", lit("negative_ship_time")
    )
    side_by_side(
        spark,
        lambda: warehouse.replace(QUARANTINED_RECORDS_TABLE, quarantined_records),
        lambda: warehouse.replace(QUARANTINED_FACT_TABLE, quarantined_facts),
    )
    return warehouse.replace(
        FACT_TABLE, fact.filter("time_to_ship_hours IS NULL OR time_to_ship_hours >= 0")
    )


def _with_rejection_reason(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse the records and add a rejection ``reason``, which is null for valid records."""
    reason = expr(
        "CASE WHEN status <> 'ok' THEN status WHEN order_id IS NULL THEN 'missing_order_id' END"
    )
    return parse_records(records, schema).withColumn("reason", reason)


def _clear_accepted_record_text(records: DataFrame, accept_condition: str) -> DataFrame:
    return records.withColumn(
        "record_text", expr(f"if({accept_condition}, NULL, record_text)")
    )


def _select_quarantined_records(feed: str, records: DataFrame) -> DataFrame:
    rejected = records.filter("reason IS NOT NULL")
    return rejected.select(
        lit(feed).alias("feed"), *schemas.CSV_RECORDS_SCHEMA.names, "reason"
    )
