"""DuckDB reference SQL for the queries in ``updates``."""

from stagewise.plans.common_sql import (
    LOG_COLUMNS,
    UPDATED_LOG,
    ORDER_COLUMNS,
    fact,
    logged,
)
from stagewise.schemas import FACT_SCHEMA

MERGED_ORDERS = f"""
    SELECT {ORDER_COLUMNS}, change_id AS last_change_id
    FROM (SELECT DISTINCT ON (order_id) * FROM order_updates ORDER BY order_id, changed_at DESC, change_id DESC)
    WHERE op <> 'delete'
    UNION ALL SELECT {ORDER_COLUMNS}, NULL FROM raw_orders ANTI JOIN order_updates USING (order_id)"""

DISTINCT_LOG = f"""
    SELECT {LOG_COLUMNS}, if(bool_or(batch_no IS NULL), 0, min(batch_no)) AS first_batch
    FROM (FROM raw_logs UNION ALL BY NAME FROM log_updates) GROUP BY {LOG_COLUMNS}"""

UPDATED_FACT = f"FROM {fact(f'({MERGED_ORDERS})', UPDATED_LOG)}"

_ORDER_MONTH_EXPR = "coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month"
BACKFILLED_FACT = f"""
    SELECT *, {_ORDER_MONTH_EXPR} FROM {fact()} WHERE order_month NOT IN ('2024-03', '2024-06')
    UNION ALL SELECT *, {_ORDER_MONTH_EXPR} FROM {fact(log=UPDATED_LOG)} WHERE order_month IN ('2024-03', '2024-06')"""

_CHANGED_COLUMNS_EXPR = " || ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, ['{name}'], [])"
    for name in FACT_SCHEMA.names
)
FACT_DIFF = f"""
    SELECT coalesce(a.order_id, b.order_id) AS order_id,
        CASE WHEN a.order_id IS NULL THEN 'added' WHEN b.order_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        if(change = 'changed', list_sort({_CHANGED_COLUMNS_EXPR}), []) AS changed_columns,
        a.sla_stage AS old_sla_stage, b.sla_stage AS new_sla_stage
    FROM {fact()} a FULL JOIN ({UPDATED_FACT}) b ON a.order_id = b.order_id WHERE len({_CHANGED_COLUMNS_EXPR}) > 0"""

TEAM_AT_EVENT_TIME = """
    SELECT message_id, e.order_id, stage, timestamp,
        CASE WHEN op = 'delete' THEN 'deleted' WHEN op IS NOT NULL THEN 'update'
            WHEN o.order_id IS NOT NULL THEN 'original' ELSE 'unknown' END AS basis,
        change_id,
        CASE basis WHEN 'update' THEN u.fulfillment_team
            WHEN 'original' THEN o.fulfillment_team END AS fulfillment_team,
        CASE basis WHEN 'update' THEN u.priority WHEN 'original' THEN o.priority END AS priority
    FROM log_updates e
    LEFT JOIN raw_orders o ON o.order_id = e.order_id
    LEFT JOIN order_updates u ON u.order_id = e.order_id AND changed_at <= timestamp
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY changed_at DESC, change_id DESC) = 1"""

# Prefix order IDs with the release number so that all releases can be computed as one fact table.
_RELEASED_ORDERS = """(
    SELECT * REPLACE (release_no || '/' || order_id AS order_id), order_id AS plain_id
    FROM (SELECT DISTINCT ON (release_no, order_id) *
        FROM releases JOIN (FROM raw_orders UNION ALL BY NAME FROM order_updates)
            ON batch_no IS NULL OR batch_no <= upto
        ORDER BY release_no, order_id, changed_at DESC NULLS LAST, change_id DESC)
    WHERE op IS DISTINCT FROM 'delete')"""
_RELEASED_LOG = """(
    SELECT release_no || '/' || order_id AS order_id, stage, timestamp
    FROM releases JOIN (FROM raw_logs UNION ALL BY NAME FROM log_updates) ON batch_no IS NULL OR batch_no <= upto)"""
RELEASE_KPIS = f"""
    WITH releases AS (
        SELECT upto, (row_number() OVER (ORDER BY upto NULLS FIRST) - 1)::INT AS release_no FROM (
            SELECT NULL::INT AS upto UNION SELECT batch_no FROM order_updates UNION SELECT batch_no FROM log_updates)),
    facts AS MATERIALIZED (FROM {logged(_RELEASED_ORDERS, _RELEASED_LOG)} WHERE was_cancelled = 0),
    earlier AS (SELECT plain_id, release_no + 1 AS release_no, sla_stage AS was FROM facts)
    SELECT release_no, {_ORDER_MONTH_EXPR}, upto AS batch_no, count(*) AS orders, 100 * avg((NOT is_late)::INT) AS on_time_rate,
        100 * avg(was_backordered) AS backorder_rate, avg(to_deliver) / 100 AS avg_cycle_time_hrs,
        count(*) FILTER (release_no > 0 AND was IS NULL) AS new_orders,
        count(*) FILTER (was <> sla_stage) AS restated_orders
    FROM facts LEFT JOIN earlier USING (plain_id, release_no) GROUP BY release_no, order_month, upto"""

ORDER_VERSIONS = f"""
    WITH states AS (
        SELECT *, op IS DISTINCT FROM 'delete' AS present, if(present, row({ORDER_COLUMNS}), NULL) AS state
        FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
        QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY change_id DESC) = 1),
    turns AS (
        FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST))
    SELECT order_id, (sum(present::INT) OVER so_far)::BIGINT AS version_no, {ORDER_COLUMNS.removeprefix("order_id,")},
        changed_at AS valid_from, lead(changed_at) OVER so_far AS valid_to, change_id
    FROM turns WINDOW so_far AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST) QUALIFY present"""

ARCHIVED_LOG = f"""
    SELECT {LOG_COLUMNS}, if(archive_month IS NULL, 'live', 'archive') AS store, archive_month
    FROM {UPDATED_LOG} LEFT JOIN (
        SELECT order_id, strftime(max(timestamp), '%Y-%m') AS archive_month FROM {UPDATED_LOG} GROUP BY order_id
        HAVING bool_or(stage IN ('Delivered', 'Cancelled')) AND max(timestamp) < TIMESTAMP '2024-06-01'
    ) USING (order_id)"""
