"""DuckDB reference queries for ``buyers``."""

from stagewise.plans.common_sql import ACTIVE_ORDERS, SHIPPED_ORDERS

BUYER_SCORECARD = f"""
    WITH buyers AS (
        SELECT buyer_name, count(*) AS orders, count(*) FILTER (is_late) AS breached,
            count(*) FILTER (was_backordered = 1) AS backordered, max(order_date) AS last_order_at,
            sum(if(isfinite(order_value_usd), order_value_usd, 0)::VARCHAR::DECIMAL(38, 2)) AS worth
        FROM {ACTIVE_ORDERS} WHERE buyer_name IS NOT NULL GROUP BY buyer_name)
    SELECT * EXCLUDE (worth), worth::DOUBLE AS value_usd, row_number() OVER ranking AS position,
        100 * sum(worth) OVER ranking / nullif(sum(worth) OVER (), 0) AS cumulative_pct
    FROM buyers WINDOW ranking AS (ORDER BY worth DESC, buyer_name)"""

BREACH_STREAKS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY buyer_name ORDER BY order_date, order_id) AS n,
            n - row_number() OVER (PARTITION BY buyer_name, is_late ORDER BY order_date, order_id) AS island,
            count(*) OVER (PARTITION BY buyer_name) AS placed
        FROM {SHIPPED_ORDERS} WHERE buyer_name IS NOT NULL)
    SELECT buyer_name, arg_min(order_id, n) AS first_order_id, arg_max(order_id, n) AS last_order_id,
        min(order_date) AS started_at, max(order_date) AS ended_at, count(*) AS orders, bool_or(n = placed) AS ongoing
    FROM numbered WHERE is_late GROUP BY buyer_name, island HAVING count(*) >= 3"""

NAME_CLUSTERS = """
    WITH RECURSIVE names AS (
        SELECT buyer_name, count(*) AS orders, lower(regexp_replace(buyer_name, '[^A-Za-z0-9]', '', 'g')) AS form
        FROM raw_orders WHERE buyer_name IS NOT NULL GROUP BY buyer_name),
    forms AS (SELECT DISTINCT form FROM names WHERE form <> ''),
    links AS MATERIALIZED (
        SELECT a.form AS source, b.form AS target FROM forms a JOIN forms b
        ON if(abs(len(a.form) - len(b.form)) <= 1, levenshtein(a.form, b.form) = 1, false)),
    reachable AS (
        SELECT form, form AS other FROM forms
        UNION SELECT form, target FROM reachable JOIN links ON source = other),
    roots AS (SELECT form, min(other) AS root FROM reachable GROUP BY form)
    SELECT buyer_name, orders, first_value(buyer_name) OVER (linked ORDER BY orders DESC, buyer_name) AS canonical_name,
        count(*) OVER linked AS cluster_names, sum(orders) OVER linked::BIGINT AS cluster_orders
    FROM names LEFT JOIN roots USING (form) WINDOW linked AS (PARTITION BY coalesce(root, buyer_name))"""
