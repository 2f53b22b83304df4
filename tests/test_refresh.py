"""Test warehouse table storage, table name validation and SQL file materialization."""

import csv
import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, ParseException

from stagewise import schemas
from stagewise.jobs.materialize import materialize
from tests.support import cases
from tests.support.compare import assert_same_rows


def write_csv_file(path, header, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def read_csv_records(directory):
    records = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_json_records(directory):
    return [
        json.loads(line)
        for path in sorted(Path(directory).glob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


@pytest.fixture
def inputs(tmp_path):
    orders_path = write_csv_file(
        tmp_path / "placed.csv", schemas.ORDERS_SCHEMA.names, cases.ORDERS
    )
    return orders_path, write_csv_file(
        tmp_path / "stages.csv", schemas.LOGS_SCHEMA.names, cases.LOGS
    )


def test_tables_use_zstd_compression(spark, warehouse):
    warehouse.replace("numbers", spark.range(100).coalesce(1))
    (file,) = Path(warehouse.location("numbers")).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_query_can_read_own_target_and_failure_leaves_target_unchanged(
    spark, warehouse, tmp_path
):
    path = tmp_path / "query.sql"
    warehouse.replace("numbers", spark.range(3))
    original_location = warehouse.location("numbers")
    path.write_text("SELECT id + 1 AS id FROM numbers")
    materialize(warehouse, "numbers", str(path), numbers=warehouse.read("numbers"))
    path.write_text("SELECT 1 / (id - 3) AS id FROM numbers")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        materialize(warehouse, "numbers", str(path), numbers=warehouse.read("numbers"))
    assert_same_rows(warehouse.read("numbers"), [(1,), (2,), (3,)])
    assert warehouse.superseded("numbers") == [original_location]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW numbers",
        "WITH a AS (SELECT 1) INSERT INTO numbers TABLE a",
        "SELECT 1; DROP VIEW numbers",
        "SET a=b",
    ],
)
def test_sql_file_must_contain_single_query(spark, warehouse, tmp_path, statement):
    (tmp_path / "command.sql").write_text(statement)
    with pytest.raises(ParseException):
        materialize(
            warehouse, "result", str(tmp_path / "command.sql"), numbers=spark.range(3)
        )
    assert spark.table("numbers").count() == 3 and not warehouse.has("result")


def test_materialize_replaces_table_unless_sql_file_is_missing_or_invalid(
    spark, warehouse, tmp_path
):
    orders, _ = cases.tables(spark)
    path = tmp_path / "query.sql"
    warehouse.replace("summary", spark.range(5))
    query = (
        "-- café; first\nSELECT 'é;' AS mark, count(*) AS n FROM raw_orders;\n-- done"
    )
    path.write_text(query, encoding="utf-8-sig")
    assert (
        materialize(warehouse, "summary", str(path), raw_orders=orders).row_count == 1
    )

    with pytest.raises(FileNotFoundError):
        materialize(
            warehouse, "summary", str(tmp_path / "absent.sql"), raw_orders=orders
        )
    path.write_text("SELECT no_such_column FROM raw_orders")
    with pytest.raises(AnalysisException):
        materialize(warehouse, "summary", str(path), raw_orders=orders)
    assert warehouse.read("summary").collect() == [("é;", 11)]


@pytest.mark.parametrize("name", ["", "..", "a/b", "../outside"])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.path(name)
