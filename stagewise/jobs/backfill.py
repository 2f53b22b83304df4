"""Partition the fact table by order month, so late-arriving log rows only require backfilling affected months."""

import re
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from stagewise import schemas
from stagewise.functions.times import moment, to_year_month
from stagewise.operators.fact import order_fact
from stagewise.operators.lifecycle import get_case_history
from stagewise.sources.parts import PartitionedTable
from stagewise.sources.warehouse import Warehouse

MONTHLY_FACT_TABLE = "fact_by_month"
UNKNOWN_MONTH = "unknown"


def write_by_month(warehouse: Warehouse, fact: DataFrame) -> None:
    """Overwrite the table, partitioned by ``order_month``. Large partitions are written by multiple tasks."""
    _table(warehouse).replace(_with_order_month(fact))


def read_by_month(warehouse: Warehouse) -> DataFrame:
    """Read the monthly fact table. Filtering on ``order_month`` prunes partitions."""
    return _table(warehouse).read()


def rebuild_months(
    warehouse: Warehouse, orders: DataFrame, logs: DataFrame, months: Sequence[str]
) -> None:
    """Atomically overwrite only the partitions for ``months``, given as ``yyyy-MM`` or ``unknown``.

    All of an order's log rows are included, regardless of their timestamps.
    """
    selected_orders = orders.filter(
        reduce(or_, map(_order_month_predicate, months), lit(False))
    )
    _table(warehouse).replace(
        _with_order_month(
            order_fact(selected_orders, get_case_history(logs, selected_orders))
        ),
        months,
    )


def _table(warehouse: Warehouse) -> PartitionedTable:
    return PartitionedTable(
        warehouse, MONTHLY_FACT_TABLE, schemas.FACT_SCHEMA, "order_month"
    )


def _with_order_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(
        "order_month", coalesce(to_year_month("order_date"), lit(UNKNOWN_MONTH))
    )


def _order_month_predicate(month: str) -> Column:
    """Build a range predicate directly on ``order_date`` so it can be pushed down to the Parquet scan."""
    if month == UNKNOWN_MONTH:
        return isnull("order_date")
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"Not a month in the form yyyy-MM: {month!r}")
    start = date.fromisoformat(f"{month}-01")
    end = (start + timedelta(days=31)).replace(day=1)
    return (col("order_date") >= moment(start)) & (col("order_date") < moment(end))
