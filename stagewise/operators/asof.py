"""As-of (point-in-time) join: match each row to the version of its key that was valid at the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from stagewise.operators.ordering import PreviousNonNull, in_order


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    join_key: str,
    time_col: str,
    tie_break: Sequence[str],
    strictly_before: bool = False,
) -> DataFrame:
    """Add a ``version`` struct to ``df`` with the key's latest row in ``versions`` at or before ``time_col``.

    Versions with equal timestamps are ordered by ``tie_break``, and null timestamps sort first. Null
    keys never match. The inputs are unioned and sorted rather than joined, which avoids row explosion
    for keys with many rows and many versions.
    """
    row_rank, version_rank = (0, 1) if strictly_before else (1, 0)
    history = versions.dropna(subset=join_key).select(
        join_key,
        time_col,
        lit(version_rank).alias("_turn"),
        struct(*tie_break).alias("_tie_break"),
        struct(*(name for name in versions.columns if name != join_key)).alias(
            "_version"
        ),
    )
    unioned = df.withColumn("_turn", lit(row_rank)).unionByName(
        history, allowMissingColumns=True
    )
    matched = in_order(
        unioned,
        [join_key],
        [time_col, "_turn", "_tie_break"],
        version=PreviousNonNull("_version"),
    )
    return matched.filter(f"_turn = {row_rank}").select(*df.columns, "version")
