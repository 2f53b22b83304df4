"""Frequent itemset mining over a few columns, where each row has one ``name=value`` item per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    concat,
    count,
    explode,
    expr,
    grouping_id,
    lit,
    sort_array,
    try_divide,
    when,
)

from stagewise.sources.scratch import stash_measured


def find_frequent_itemsets(
    df: DataFrame, item_cols: Sequence[str], outcome_col: str, inverse_min_support: int
) -> DataFrame:
    """Find itemsets with support of at least ``1 / inverse_min_support`` and their association with an outcome.

    Returns the sorted ``items``, their support count (``holders``), the number of those rows where ``outcome_col``
    is 1 (``hits``), the ``confidence`` and its ``lift`` over the base rate. With one item per column, a cube
    enumerates all candidates, so no search is needed. Infrequent values cannot be part of a frequent itemset and
    are set to null first, which keeps the cube small even when a column has millions of distinct values.
    """
    counts, totals = stash_measured(
        df.groupBy(
            *(
                concat(lit(f"{name}="), col(name).cast("string")).alias(name)
                for name in item_cols
            )
        ).agg(count("*").alias("holders"), F.sum(outcome_col).alias("hits")),
        holders=expr("zeroifnull(sum(holders))"),
        hits=expr("zeroifnull(sum(hits))"),
    )
    sum_exprs = [expr("sum(holders) AS holders"), expr("sum(hits) AS hits")]
    is_frequent = f"holders * {inverse_min_support} >= {totals['holders']}"

    # Safe to collect: each column has at most `inverse_min_support` frequent values.
    item_counts = (
        counts.withColumn("item", explode(array(*item_cols)))
        .groupBy("item")
        .agg(*sum_exprs)
    )
    frequent_items = [
        row.item
        for row in item_counts.filter(f"item IS NOT NULL AND {is_frequent}").collect()
    ]
    pruned_cols = [
        when(
            col(name).isin(
                [item for item in frequent_items if item.startswith(f"{name}=")]
            ),
            col(name),
        ).alias(name)
        for name in item_cols
    ]
    confidence = expr("hits / holders")
    return (
        counts.groupBy(*pruned_cols)
        .agg(*sum_exprs)
        .cube(*item_cols)
        .agg(*sum_exprs, bit_count(grouping_id()).alias("left_out"))
        .withColumn("items", sort_array(array_compact(array(*item_cols))))
        .filter(
            f"{is_frequent} AND size(items) > 0 AND size(items) + left_out = {len(item_cols)}"
        )
        .select(
            "items",
            "holders",
            "hits",
            confidence.alias("confidence"),
            try_divide(confidence * totals["holders"], lit(totals["hits"])).alias(
                "lift"
            ),
        )
    )
