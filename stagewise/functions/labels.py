"""Dictionary encoding of common string values to reduce shuffle size.

A value in the dictionary is encoded as its rank. Any other value passes through unchanged, so the dictionary
affects only data size, never results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, shiftleft, shiftright, when

from stagewise.functions.columns import (
    ColumnOrName,
    column,
    ordinal_sort_key,
    to_sql_literals,
)

_PACKED_RANKS_COLUMN = "_label_ranks"


def unlisted_value(col_name: str, labels: Sequence[str]) -> Column:
    """Return a string column's value if it is not in ``labels``, otherwise null."""
    return when(ordinal_sort_key(col_name, labels) == len(labels), col(f"`{col_name}`"))


def decode_label(
    rank: ColumnOrName, fallback: ColumnOrName, labels: Sequence[str]
) -> Column:
    """Decode ``rank`` to its label, using ``fallback`` from :func:`unlisted_value` for ranks outside ``labels``."""
    return coalesce(
        get(expr(f"array({to_sql_literals(*labels)})"), column(rank)), fallback
    )


def pack_labels(df: DataFrame, dictionaries: Mapping[str, Sequence[str]]) -> DataFrame:
    """Dictionary-encode string columns into one added bit-packed column. Decode with :func:`unpack_labels`."""
    packed_ranks = sum(
        shiftleft(ordinal_sort_key(name, dictionaries[name]).cast("long"), bits.start)
        for name, bits in _get_bit_ranges(dictionaries).items()
    )
    return df.withColumns(
        {_PACKED_RANKS_COLUMN: packed_ranks}
        | {name: unlisted_value(name, labels) for name, labels in dictionaries.items()}
    )


def unpack_labels(
    df: DataFrame, dictionaries: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Decode the columns encoded by :func:`pack_labels`, given the same ``dictionaries``."""
    ranks = {
        name: shiftright(_PACKED_RANKS_COLUMN, bits.start) % 2 ** len(bits)
        for name, bits in _get_bit_ranges(dictionaries).items()
    }
    return df.withColumns(
        {
            name: decode_label(ranks[name], name, labels)
            for name, labels in dictionaries.items()
        }
    ).drop(_PACKED_RANKS_COLUMN)


def _get_bit_ranges(dictionaries: Mapping[str, Sequence[str]]) -> dict[str, range]:
    """Return each column's bit range in the packed value, reserving two extra ranks for unlisted values and null."""
    bit_ranges, end = {}, 0
    for name, labels in dictionaries.items():
        bit_ranges[name] = range(end, end := end + (len(labels) + 1).bit_length())
    if end > 63:
        raise ValueError(
            f"These labels need {end} bits, which is more than one number holds"
        )
    return bit_ranges
