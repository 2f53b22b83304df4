"""Ingest the source feeds, and build, validate and export the fact table."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from stagewise import schemas
from stagewise.analytics.validation import check_fact
from stagewise.jobs import exports, ingest, standardize
from stagewise.jobs.materialize import materialize
from stagewise.operators import fact
from stagewise.sources.tables import (
    read_logs_with_updates,
    read_orders_and_logs,
    read_table,
)
from stagewise.sources.warehouse import EXTENDED_FACT_TABLE, FACT_TABLE, Warehouse


def order_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the fact table with each active order's lead times, backorder flag, SLA status and bottleneck."""
    fact_df = fact.order_fact(*read_orders_and_logs(spark, data_dir))
    return Warehouse.at(spark, out_dir).replace(FACT_TABLE, fact_df).rows


def order_fact_extended(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the extended fact table, which has milestone timestamps and a null SLA status for unshipped orders."""
    fact_df = fact.order_fact_extended(*read_orders_and_logs(spark, data_dir))
    return Warehouse.at(spark, out_dir).replace(EXTENDED_FACT_TABLE, fact_df).rows


def materialize_sql_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild a table from the packaged SQL file, a version of the fact query that keeps cancelled orders."""
    orders_df, logs_df = read_orders_and_logs(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    with resources.as_file(
        resources.files(__package__) / "fact_with_cancelled.sql"
    ) as path:
        return materialize(
            warehouse,
            "fact_all_orders",
            f"file:{path}",
            raw_orders=orders_df,
            raw_logs=logs_df,
        ).rows


def validate_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fact table both with and without the newly arrived log rows."""
    orders_df, logs_df = read_orders_and_logs(spark, data_dir)
    current_checks_df = check_fact(fact.build_order_outcomes(orders_df, logs_df))
    updated_checks_df = check_fact(
        fact.build_order_outcomes(orders_df, read_logs_with_updates(spark, data_dir))
    )
    return current_checks_df.selectExpr("'current' AS candidate", "*").union(
        updated_checks_df.selectExpr("'updated'", "*")
    )


def export_fact_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the fact table as CSV that round-trips losslessly."""
    fact_df = fact.order_fact(*read_orders_and_logs(spark, data_dir))
    return exports.export_csv(Warehouse.at(spark, out_dir), exports.FACT_CSV, fact_df)


def ingest_orders_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the depots' order records into a typed landing table, with a status for each record."""
    records_df = read_table(spark, data_dir, "order_csv")
    landing_table = ingest.land_records(
        Warehouse.at(spark, out_dir),
        ingest.LANDED_ORDERS_TABLE,
        records_df,
        schemas.ORDERS_SCHEMA,
    )
    return landing_table.rows.drop("record_text")


def ingest_logs_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the depots' log records into a typed landing table, with a status for each record."""
    records_df = read_table(spark, data_dir, "log_csv")
    landing_table = ingest.land_records(
        Warehouse.at(spark, out_dir),
        ingest.LANDED_LOGS_TABLE,
        records_df,
        schemas.LOGS_SCHEMA,
    )
    return landing_table.rows.drop("record_text")


def refresh_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fact table from the depots' feeds, quarantining malformed or invalid records."""
    feeds = read_table(spark, data_dir, "order_csv"), read_table(
        spark, data_dir, "log_csv"
    )
    return ingest.refresh_with_quarantine(Warehouse.at(spark, out_dir), *feeds).rows


def standardize_raw_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write cleaned copies of the raw tables with canonical spellings, and report the impact on each order."""
    orders_df, logs_df = read_orders_and_logs(spark, data_dir)
    standardized = standardize.standardize(
        Warehouse.at(spark, out_dir), orders_df, logs_df
    )
    return standardize.compute_standardization_impact(orders_df, logs_df, standardized)
