"""Data quality audits of the raw tables, covering issues that the fact table would silently drop or mask."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnotnull,
    lit,
    sha2,
    spark_partition_id,
    unhex,
)

from stagewise import schemas
from stagewise.domain import KNOWN_STAGES, PRIORITIES, RECEIVED
from stagewise.functions.columns import finite_or_null
from stagewise.functions.text import format_order_id, parse_order_number
from stagewise.functions.times import seconds_between
from stagewise.operators.lifecycle import first_entry
from stagewise.operators.ordering import (
    GroupSize,
    PreviousNonNull,
    Lead,
    RowNumber,
    in_order,
)
from stagewise.operators.skew import lookup_join
from stagewise.sources.scratch import stash

_DUPLICATE_MATCH_COLUMNS = (
    "buyer_name",
    "product_category",
    "total_units",
    "order_value_usd",
)
_ORDER_SORT_COLUMNS = ("order_date", "order_id")
_SKETCH_MERGE_PARTITIONS = 512


def audit_data_quality(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row per data quality check, with the number of violations and of rows checked."""
    received_times = logs.groupBy("order_id").agg(
        first_entry(RECEIVED).alias("received_at"), lit(True).alias("logged")
    )
    order_issues = _count_issues(
        orders.join(received_times, "order_id", "left"),
        F.count("*"),
        {
            "order_missing_value": count_if(_any_null(schemas.ORDERS_SCHEMA.names)),
            "order_unknown_priority": count_if(~col("priority").isin(*PRIORITIES)),
            "order_bad_amount": expr(
                "count_if(order_value_usd <= 0 OR total_units <= 0)"
            ),
            "order_without_logs": expr("count_if(logged IS NULL)"),
            "order_received_mismatch": expr("count_if(received_at <> order_date)"),
        },
    )
    order_dates = orders.selectExpr("order_id", "order_date", "true AS ordered")
    log_issues = _count_issues(
        lookup_join(
            logs.select(*schemas.LOG_ENTRIES_SCHEMA.names),
            order_dates,
            "order_id",
            "left",
        ),
        F.count("*"),
        {
            "log_missing_value": count_if(_any_null(schemas.LOG_ENTRIES_SCHEMA.names)),
            "log_unknown_stage": count_if(~col("stage").isin(*KNOWN_STAGES)),
            "log_without_order": expr(
                "count_if(order_id IS NOT NULL AND ordered IS NULL)"
            ),
            "log_before_order": expr("count_if(timestamp < order_date)"),
        },
    )
    duplicate_issues = _count_issues(
        logs.groupBy(*schemas.LOGS_SCHEMA.names).count(),
        expr("zeroifnull(sum(count))"),
        {"log_repeated": expr("zeroifnull(sum(count - 1))")},
    )
    return order_issues.unionByName(log_issues).unionByName(duplicate_issues)


def find_order_number_gaps(orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Find ranges of order numbers missing from ``orders`` and count how many of those numbers appear in ``logs``."""
    order_ids = orders.selectExpr("order_id", "true AS ordered").union(
        logs.selectExpr("order_id", "false")
    )
    order_numbers = stash(
        order_ids.groupBy("order_id")
        .agg(F.max("ordered").alias("ordered"))
        .groupBy(parse_order_number("order_id").alias("number"))
        .agg(F.max("ordered").alias("ordered"))
    ).filter("number IS NOT NULL")
    gaps = (
        in_order(
            order_numbers,
            [],
            ["number"],
            below=PreviousNonNull(expr("if(ordered, number, NULL)")),
        )
        .filter("below IS NOT NULL AND (NOT ordered OR number > below + 1)")
        .groupBy("below")
        .agg(
            expr("max(number) FILTER (WHERE ordered) AS above"),
            expr("count_if(NOT ordered) AS logged_orders"),
        )
    )
    return gaps.filter("above IS NOT NULL").select(
        format_order_id(expr("below + 1")).alias("first_missing_id"),
        format_order_id(expr("above - 1")).alias("last_missing_id"),
        expr("above - below - 1 AS missing_orders"),
        "logged_orders",
    )


def find_duplicate_submissions(
    orders: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Find orders that duplicate an earlier order under a new id.

    Orders with the same buyer, category, units and value form a burst as long as consecutive orders are
    at most ``within_seconds`` apart. All orders in a burst except the first are returned.
    """
    burst_start = PreviousNonNull(expr("if(opens, struct(order_id, order_date), NULL)"))
    bursts = in_order(
        stash(_find_burst_orders(orders, within_seconds)),
        _DUPLICATE_MATCH_COLUMNS,
        _ORDER_SORT_COLUMNS,
        original=burst_start,
    )
    duplicates = stash(
        bursts.filter("NOT opens").select(
            "order_id",
            col("original.order_id").alias("original_order_id"),
            seconds_between("original.order_date", "order_date")
            .cast("double")
            .alias("seconds_after"),
        )
    )
    group_sizes = duplicates.groupBy("original_order_id").agg(
        expr("count(*) + 1 AS group_size")
    )
    return lookup_join(duplicates, group_sizes, "original_order_id").select(
        *duplicates.columns, "group_size"
    )


def find_heavy_hitters(
    df: DataFrame, value_col: str, min_share: float = 0.002
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null rows, using a fixed-size sketch.

    There are no false negatives, no value below ``min_share / 2`` is returned, and each estimate is off by at
    most ``min_share / 8`` of the rows. Only one sketch per partition is shuffled. The sketches are merged across
    several tasks, and the resulting estimates are summed.
    """
    max_items_tracked = round(48 / min_share)
    return (
        df.filter(isnotnull(value_col))
        .select(
            value_col, (spark_partition_id() % _SKETCH_MERGE_PARTITIONS).alias("merger")
        )
        .groupBy("merger")
        .agg(
            expr(
                f"approx_top_k(`{value_col}`, {max_items_tracked}, {max_items_tracked}) AS top"
            )
        )
        .selectExpr("inline(top) AS (value, estimate)")
        .groupBy("value")
        .agg(F.sum("estimate").alias("estimated_rows"))
        .withColumn("total_rows", df.agg(F.count(value_col)).scalar())
        .filter(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))
    )


def stratified_sample(
    fact: DataFrame, one_in: int = 50, seed: str = "audit:"
) -> DataFrame:
    """Sample ``1 / one_in`` of the orders, rounded up, per team, priority and SLA outcome, with sampling weights.

    Orders with the smallest SHA-256 digest of ``seed`` and the order id are selected, so the sample is
    reproducible. The weights sum to the total number of orders.
    """
    stratum_keys = ["fulfillment_team", "priority", "sla_stage"]
    digest = unhex(sha2(concat(lit(seed), "order_id"), 256)).alias("digest")
    orders = stash(fact.select("order_id", *stratum_keys, digest))
    return (
        in_order(
            orders,
            stratum_keys,
            ["digest"],
            draw=RowNumber(),
            stratum_orders=GroupSize(),
        )
        .withColumn("taken", expr(f"(stratum_orders + {one_in - 1}) div {one_in}"))
        .filter("draw <= taken")
        .selectExpr(
            "order_id",
            *stratum_keys,
            "stratum_orders",
            "stratum_orders / taken AS weight",
        )
    )


def _find_burst_orders(orders: DataFrame, within_seconds: int) -> DataFrame:
    """Find orders at most ``within_seconds`` from a matching order; ``opens`` flags the first of each burst."""

    def is_burst_boundary(start: str, end: str) -> Column:
        return coalesce(seconds_between(start, end) > within_seconds, lit(True))

    valid_orders = (
        orders.withColumn("order_value_usd", finite_or_null("order_value_usd"))
        .select(*_DUPLICATE_MATCH_COLUMNS, *_ORDER_SORT_COLUMNS)
        .dropna()
    )
    with_adjacent_dates = in_order(
        valid_orders,
        _DUPLICATE_MATCH_COLUMNS,
        _ORDER_SORT_COLUMNS,
        before=PreviousNonNull("order_date"),
        after=Lead("order_date"),
    )
    is_first = is_burst_boundary("before", "order_date")
    is_last = is_burst_boundary("order_date", "after")
    return with_adjacent_dates.filter(~(is_first & is_last)).select(
        *valid_orders.columns, is_first.alias("opens")
    )


def _any_null(columns: list[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def _count_issues(
    df: DataFrame, checked_count: Column, issue_aggs: Mapping[str, Column]
) -> DataFrame:
    counts = df.agg(
        checked_count.alias("checked_rows"),
        *(count.alias(issue) for issue, count in issue_aggs.items()),
    )
    return counts.unpivot(
        "checked_rows", list(issue_aggs), "issue", "violations"
    ).select("issue", "violations", "checked_rows")
