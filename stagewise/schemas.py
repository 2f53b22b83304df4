"""Explicit schemas for the input and fact tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


_ORDER_LABELS_SCHEMA = build_schema(
    order_id=TEXT,
    buyer_name=TEXT,
    region=TEXT,
    fulfillment_team=TEXT,
    priority=TEXT,
    product_category=TEXT,
)
_LEAD_TIMES_SCHEMA = build_schema(
    time_to_confirm_hours=DOUBLE,
    time_to_ship_hours=DOUBLE,
    time_to_deliver_hours=DOUBLE,
)

ORDERS_SCHEMA = build_schema(
    _ORDER_LABELS_SCHEMA,
    order_date=TIMESTAMP_NTZ,
    order_value_usd=DOUBLE,
    total_units=LONG,
)
LOG_ENTRIES_SCHEMA = build_schema(order_id=TEXT, stage=TEXT, timestamp=TIMESTAMP_NTZ)
LOGS_SCHEMA = build_schema(LOG_ENTRIES_SCHEMA, event=TEXT, notes=TEXT)
ORDER_UPDATES_SCHEMA = build_schema(
    build_schema(change_id=LONG, batch_no=INT, changed_at=TIMESTAMP_NTZ, op=TEXT),
    ORDERS_SCHEMA,
)
LOG_UPDATES_SCHEMA = build_schema(
    build_schema(message_id=LONG, batch_no=INT, received_at=TIMESTAMP_NTZ), LOGS_SCHEMA
)
CSV_RECORDS_SCHEMA = build_schema(record_id=LONG, file_name=TEXT, record_text=TEXT)
ORDER_PLANS_SCHEMA = build_schema(
    order_id=TEXT,
    stage_seconds=ArrayType(INT),
    hold_index=INT,
    hold_seconds=INT,
    cancel_index=INT,
)
SAVED_VIEWS_SCHEMA = build_schema(
    view_id=LONG,
    title=TEXT,
    regions=TEXT_ARRAY,
    priorities=TEXT_ARRAY,
    teams=TEXT_ARRAY,
    date_from=DATE,
    date_to=DATE,
)
EVENTS_SCHEMA = build_schema(
    event_id=LONG, ts=TIMESTAMP_NTZ, user_id=LONG, event_type=TEXT
)

FACT_SCHEMA = build_schema(
    _ORDER_LABELS_SCHEMA,
    select_fields(ORDERS_SCHEMA, "order_value_usd", "total_units", "order_date"),
    _LEAD_TIMES_SCHEMA,
    was_backordered=INT,
    was_cancelled=INT,
    sla_stage=TEXT,
    sla_breached=INT,
    bottleneck_stage=TEXT,
)
EXTENDED_FACT_SCHEMA = build_schema(
    ORDERS_SCHEMA,
    build_schema(
        confirmed_at=TIMESTAMP_NTZ, shipped_at=TIMESTAMP_NTZ, delivered_at=TIMESTAMP_NTZ
    ),
    _LEAD_TIMES_SCHEMA,
    sla_stage=TEXT,
    sla_breached=INT,
    was_backordered=INT,
    bottleneck_stage=TEXT,
    bottleneck_hours=DOUBLE,
)
