"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagewise import schemas

INPUT_SCHEMAS = {
    "raw_orders": schemas.ORDERS_SCHEMA,
    "raw_logs": schemas.LOGS_SCHEMA,
    "order_updates": schemas.ORDER_UPDATES_SCHEMA,
    "log_updates": schemas.LOG_UPDATES_SCHEMA,
    "order_csv": schemas.CSV_RECORDS_SCHEMA,
    "log_csv": schemas.CSV_RECORDS_SCHEMA,
    "order_plans": schemas.ORDER_PLANS_SCHEMA,
    "saved_views": schemas.SAVED_VIEWS_SCHEMA,
    "events": schemas.EVENTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_orders_and_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the orders table and its stage log."""
    return read_table(spark, data_dir, "raw_orders"), read_table(
        spark, data_dir, "raw_logs"
    )


def read_logs_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the stage log and all log updates, without deduplicating."""
    updates_df = read_table(spark, data_dir, "log_updates").select(
        *schemas.LOGS_SCHEMA.names
    )
    return read_table(spark, data_dir, "raw_logs").unionByName(updates_df)


def list_batch_numbers(*update_dfs: DataFrame) -> list[int]:
    """Return the distinct daily batch numbers across the update tables, in ascending order."""
    batch_numbers_df = reduce(
        DataFrame.union, (df.select("batch_no") for df in update_dfs)
    )
    return sorted(row.batch_no for row in batch_numbers_df.distinct().collect())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows. The optimizer knows its size, and it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
