"""Ingestion of corrupt CSV records. All records are synthetic and the corruption is deliberate."""

from datetime import datetime

from stagewise import schemas
from stagewise.jobs import ingest
from stagewise.sources.scratch import stash
from stagewise.sources.tables import create_literal_df
from tests.support.compare import assert_same_rows, get_physical_plan

NOON = datetime(2024, 2, 29, 12)
MALFORMED_ROW = ("malformed", None, None, None, None, None)
LOG_RECORDS = {
    '"A","""x"", y",2024-02-29 12:00:00,"", NA\\': (
        "ok",
        "A",
        '"x", y',
        NOON,
        None,
        " NA\\",
    ),
    'A,,"2024-02-29 12:00:00",,"'
    + '""\n' * 20_000
    + '"': ("ok", "A", None, NOON, None, '"\n' * 20_000),
    ",,,,": ("ok", None, None, None, None, None),
    "A,B,2023-02-29 12:00:00,,": ("bad_value", "A", "B", None, None, None),
    "A,B,2024-02-29 12:00:60,,": ("bad_value", "A", "B", None, None, None),
    "A,B,2024-02-29T12:00:00,,": ("bad_value", "A", "B", None, None, None),
    'A,B,"2024-02-29 12:00:00\n",,': ("bad_value", "A", "B", None, None, None),
    "A,B,,": MALFORMED_ROW,
    "A,B,,,,": MALFORMED_ROW,
    'A,B,,,"open': MALFORMED_ROW,
    'A,B,,,"closed" early': MALFORMED_ROW,
    'A,B,,,in"side': MALFORMED_ROW,
    "A,B,,,bare\nbreak": MALFORMED_ROW,
}


def feed(spark, raw_records):
    return create_literal_df(
        spark,
        [(record_id, "depot.csv", text) for record_id, text in enumerate(raw_records)],
        schemas.CSV_RECORDS_SCHEMA,
    )


def test_records_are_cast_to_schema_and_invalid_records_keep_raw_text(spark, warehouse):
    records = feed(spark, [*LOG_RECORDS, None, "", ",".join(schemas.LOGS_SCHEMA.names)])
    landed = ingest.land_records(warehouse, "landed", records, schemas.LOGS_SCHEMA)
    assert landed.row_count == len(LOG_RECORDS)
    expected = [
        (None if row[0] == "ok" else text, *row) for text, row in LOG_RECORDS.items()
    ]
    assert_same_rows(landed.rows.drop("record_id", "file_name"), expected)


def test_all_rejected_records_are_quarantined_with_reason(spark, warehouse):
    orders = [
        "A,first,,,,,2024-01-01 00:00:00,1.5,2",
        "A,second,,,,,2024-01-01 00:00:00,1.5,2",
        "A,third,,,,,2024-01-01 00:00:00,1e3,2",
        "B,early,,,,,2024-01-05 00:00:00,-1,-2",
        ",nameless,,,,,,,",
    ]
    logs = [
        "A,Shipped,2024-01-02 00:00:00,,",
        "B,Shipped,2024-01-02 00:00:00,,",
        "A;Cancelled;;;",
    ]

    published = ingest.refresh_with_quarantine(
        warehouse, feed(spark, orders), feed(spark, logs)
    )

    assert published.rows.select("buyer_name", "time_to_ship_hours").collect() == [
        ("second", 24.0)
    ]
    reasons = {0: "superseded", 2: "bad_value", 4: "missing_order_id"}
    expected = [
        *(
            ("orders", record_id, orders[record_id], reason)
            for record_id, reason in reasons.items()
        ),
        ("logs", 2, logs[2], "malformed"),
    ]
    assert_same_rows(
        warehouse.read(ingest.QUARANTINED_RECORDS_TABLE).drop("file_name"), expected
    )
    quarantined_df = warehouse.read(ingest.QUARANTINED_FACT_TABLE).select(
        "order_id", "reason"
    )
    assert quarantined_df.collect() == [("B", "negative_ship_time")]


def test_status_filter_does_not_reparse_records(spark):
    records = stash(
        create_literal_df(
            spark,
            [(1, "a.csv", "A,B,,,"), (2, "a.csv", "A,B")],
            schemas.CSV_RECORDS_SCHEMA,
        )
    )
    well_formed_df = ingest.parse_records(records, schemas.LOGS_SCHEMA).filter(
        "status <> 'malformed'"
    )
    assert get_physical_plan(well_formed_df).count("regexp_extract_all") == 1
    assert well_formed_df.select("record_id", "stage").collect() == [(1, "B")]
