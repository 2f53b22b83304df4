"""Materialize a table from a SQL file, so that analysts can change a definition without touching code."""

import threading

from pyspark.sql import DataFrame

from stagewise.sources import files
from stagewise.sources.warehouse import WriteResult, Warehouse

# Temporary views are session-scoped, so only one query at a time may register and resolve them.
_BINDING_LOCK = threading.Lock()


def materialize(
    warehouse: Warehouse, table: str, sql_path: str, **inputs: DataFrame
) -> WriteResult:
    """Overwrite ``table`` with the result of a single Spark SQL query read from a UTF-8 file.

    ``inputs`` are registered as temporary views under their keyword names. The file may contain comments and
    a trailing semicolon. If the file is missing or the query fails at any point, the table is unchanged. The query
    may read the table it overwrites. Non-query statements raise ``ParseException``.
    """
    query = files.read_text(warehouse.spark, sql_path)
    with _BINDING_LOCK:
        for name, df in inputs.items():
            df.createOrReplaceTempView(name)
        # Spark executes commands eagerly. DESCRIBE QUERY rejects non-query statements without executing them.
        warehouse.spark.sql(f"DESCRIBE QUERY {query}")
        result = warehouse.spark.sql(query)
    return warehouse.replace(table, result)
