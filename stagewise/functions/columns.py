"""General-purpose column expression helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return ``value`` as a Column, treating a string as a column name."""
    return col(value) if isinstance(value, str) else value


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def to_sql_literals(*values: str) -> str:
    """Render strings as comma-separated SQL literals. Values are hex-encoded, so nothing needs escaping."""
    return ", ".join(f"string(X'{value.encode().hex()}')" for value in values)


def ordinal_sort_key(col_name: str, values: Sequence[str]) -> Column:
    """Return a zero-based sort key for a string column: ``values`` in order, then any other value, then null."""
    unlisted_rank = len(values)
    return expr(
        f"coalesce(pmod({_position(col_name, values)} - 1, {unlisted_rank + 1}), {unlisted_rank + 1})"
    )


def index_in(col_name: str, values: Sequence[str]) -> Column:
    """Return the zero-based index of a string column's value in ``values``, or null if not found."""
    return expr(f"nullifzero({_position(col_name, values)}) - 1")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), column(value))


def to_flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def _position(col_name: str, values: Sequence[str]) -> str:
    return f"int(array_position(array({to_sql_literals(*values)}), `{col_name}`))"
