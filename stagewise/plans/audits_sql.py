"""DuckDB reference queries for ``audits``."""

from stagewise.plans.common_sql import (
    ACTIVE_ORDERS,
    KNOWN_STAGES,
    ORDER_COLUMNS,
    micros,
    order_summaries_sql,
)

_ISSUES = {
    "raw_orders": {
        "order_missing_value": f"WHERE {ORDER_COLUMNS.replace(',', ' IS NULL OR')} IS NULL",
        "order_unknown_priority": "WHERE priority NOT IN ('Critical', 'Expedited', 'Standard')",
        "order_bad_amount": "WHERE order_value_usd <= 0 OR total_units <= 0",
        "order_without_logs": "ANTI JOIN raw_logs USING (order_id)",
        "order_received_mismatch": f"JOIN {order_summaries_sql()} USING (order_id) WHERE received_at <> order_date",
    },
    "raw_logs": {
        "log_missing_value": "WHERE order_id IS NULL OR stage IS NULL OR timestamp IS NULL",
        "log_unknown_stage": f"WHERE NOT list_contains({KNOWN_STAGES}, stage)",
        "log_without_order": "ANTI JOIN raw_orders USING (order_id) WHERE order_id IS NOT NULL",
        "log_before_order": "JOIN raw_orders USING (order_id) WHERE timestamp < order_date",
        "log_repeated": "EXCEPT ALL SELECT DISTINCT * FROM raw_logs",
    },
}

QUALITY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{issue}' AS issue, count(*) AS violations, (SELECT count(*) FROM {table}) AS checked_rows
    FROM (SELECT * FROM {table} {violation_clause})"""
    for table, issues in _ISSUES.items()
    for issue, violation_clause in issues.items()
)

_ORDER_NUMBERS_TEMPLATE = "SELECT DISTINCT order_id[5:]::BIGINT AS n FROM {} WHERE regexp_full_match(order_id, 'ORD-[0-9]{{1,18}}')"
ORDER_NUMBER_GAPS = f"""
    WITH gaps AS (
        SELECT n + 1 AS low, lead(n) OVER (ORDER BY n) - 1 AS high
        FROM ({_ORDER_NUMBERS_TEMPLATE.format("raw_orders")}) QUALIFY high >= low)
    SELECT printf('ORD-%05d', low) AS first_missing_id, printf('ORD-%05d', high) AS last_missing_id,
        high - low + 1 AS missing_orders, count(n) AS logged_orders
    FROM gaps LEFT JOIN ({_ORDER_NUMBERS_TEMPLATE.format("raw_logs")}) ON n BETWEEN low AND high GROUP BY low, high"""

DOUBLE_SUBMISSIONS = f"""
    WITH alike AS (
        SELECT order_id, order_date, (buyer_name, product_category, total_units, order_value_usd) AS likeness
        FROM raw_orders
        WHERE buyer_name IS NOT NULL AND product_category IS NOT NULL AND total_units IS NOT NULL
            AND order_date IS NOT NULL AND isfinite(order_value_usd)),
    opened AS (
        SELECT *, coalesce(order_date > lag(order_date) OVER (PARTITION BY likeness ORDER BY order_date, order_id)
            + INTERVAL 600 SECOND, true) AS opens FROM alike),
    bursts AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY likeness ORDER BY order_date, order_id) AS burst FROM opened)
    SELECT order_id, first_value(order_id) OVER whole AS original_order_id,
        {micros("first_value(order_date) OVER whole", "order_date")} / 1e6 AS seconds_after,
        count(*) OVER (PARTITION BY likeness, burst) AS group_size
    FROM bursts WINDOW whole AS (PARTITION BY likeness, burst ORDER BY order_date, order_id) QUALIFY NOT opens"""

AUDIT_SAMPLE = f"""
    SELECT order_id, fulfillment_team, priority, sla_stage, count(*) OVER stratum AS stratum_orders,
        stratum_orders / ceil(stratum_orders / 50) AS weight
    FROM {ACTIVE_ORDERS} WINDOW stratum AS (PARTITION BY fulfillment_team, priority, sla_stage)
    QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || order_id)) <= ceil(stratum_orders / 50)"""
