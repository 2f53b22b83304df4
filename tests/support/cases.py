"""Eleven synthetic orders with hand-computed expected results, and helpers for building more test data."""

from datetime import datetime, timedelta
from pathlib import Path

from stagewise import schemas
from stagewise.sources.tables import create_literal_df

# Order number, priority, team and stage@offset events. Offsets from the order date are in hours or h:mm:ss.
CASES = (
    (
        1,
        "Standard",
        "A",
        "Received@0 Confirmed@2 Processing@8 Picking@20 Packed@23 Shipped@28 Delivered@76",
    ),
    (
        2,
        "Critical",
        "A",
        "Received@0 Confirmed@1 Processing@4 Picking@18 Packed@20 Shipped@24 Delivered@54",
    ),
    (
        3,
        "Critical",
        "B",
        "Received@0 Confirmed@1 Processing@4 Picking@18 Packed@20 Shipped@24:00:01 Delivered@54",
    ),
    (
        4,
        "Expedited",
        "C",
        "Received@0 Confirmed@2 Processing@6 Picking@68 Packed@70 Shipped@74 Delivered@104",
    ),
    (
        5,
        "Standard",
        "B",
        "Received@0 Confirmed@2 Backordered@50 Processing@56 Picking@66 Packed@69 Shipped@73 Delivered@103",
    ),
    (6, "Standard", "A", "Received@0 Confirmed@3 Cancelled@9 Processing@9"),
    (7, "Critical", "D", "Received@0 Confirmed@2 Processing@100"),
    (8, "Rush", "C", "Received@0 Confirmed@40 Shipped@80"),
    (9, "Standard", "D", "Received@0"),
    (10, "Standard", "A", ""),
    (
        11,
        "Expedited",
        "A",
        "Received@0 Confirmed@0:08:42 Shipped@10 Packed@12 Shipped@60 Delivered@90",
    ),
)


def order_id(number):
    return f"ORD-{number:05d}"


def placed_at(number):
    return datetime(2024, 1, 1, 8) if number % 2 else datetime(2024, 1, 3, 23, 59, 59)


def order(number, priority="Standard", team="A", **overrides):
    """Build an order row from default values and any column ``overrides``."""
    category = "Electronics" if number % 2 else "Apparel"
    defaults = (
        order_id(number),
        'Acme, "North" Ltd',
        "Midwest",
        f"Team {team}",
        priority,
        category,
    )
    row = dict(
        zip(
            schemas.ORDERS_SCHEMA.names,
            (*defaults, placed_at(number), 1000.0, 10),
            strict=True,
        )
    )
    return tuple((row | overrides).values())


def make_log_rows(number, events):
    """Build an order's log rows from a string such as ``Received@0 Shipped@24:00:01``."""
    rows = []
    for event in events.split():
        stage, offset = event.split("@")
        elapsed = timedelta(
            **dict(
                zip(
                    ("hours", "minutes", "seconds"),
                    map(float, offset.split(":")),
                    strict=False,
                )
            )
        )
        rows.append(
            (
                order_id(number),
                stage,
                placed_at(number) + elapsed,
                "stage_entered",
                None,
            )
        )
    return rows


ORDERS = [order(number, priority, team) for number, priority, team, _ in CASES]
LOGS = [
    row for number, *_, events in CASES for row in make_log_rows(number, events)
] + make_log_rows(99, "Received@0")


def tables(spark, orders=ORDERS, logs=LOGS):
    """Return the order and log rows as DataFrames."""
    return create_literal_df(spark, orders, schemas.ORDERS_SCHEMA), create_literal_df(
        spark, logs, schemas.LOGS_SCHEMA
    )


def snapshot_dir(directory):
    """Map every file under ``directory`` to its bytes, so tests can assert that nothing changed."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }
