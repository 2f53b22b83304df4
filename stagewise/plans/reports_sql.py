"""Expected results of the ``reports`` queries, in DuckDB SQL."""

from stagewise.plans.common_sql import (
    ACTIVE_ORDERS,
    logged,
    bottlenecks_sql,
    nearest,
    rate,
    rounded_mean,
)

REPORT_KPIS = f"""
    SELECT count(*) AS total_orders, min(order_date)::DATE AS date_from, max(order_date)::DATE AS date_to,
        {rate("NOT is_late")} AS on_time_rate, {rate("was_backordered = 1")} AS backorder_rate,
        {rounded_mean("to_deliver")} AS avg_cycle_time_hrs
    FROM {ACTIVE_ORDERS}"""

TEAM_SHIP_TIME = f"""
    SELECT fulfillment_team AS team, {rounded_mean("to_ship")} AS avg_hours,
        row_number() OVER (ORDER BY avg(to_ship) DESC NULLS LAST, fulfillment_team)::INT AS position
    FROM {ACTIVE_ORDERS} WHERE fulfillment_team IS NOT NULL GROUP BY fulfillment_team"""

DAILY_VOLUME = f"""
    SELECT order_date::DATE AS date, count(*) AS orders, row_number() OVER (ORDER BY order_date::DATE)::INT AS position
    FROM {ACTIVE_ORDERS} WHERE order_date IS NOT NULL GROUP BY order_date::DATE"""

SLA_BY_PRIORITY = f"""
    SELECT priority, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS breached, position
    FROM (VALUES ('Critical', 1), ('Expedited', 2), ('Standard', 3)) AS tiers(priority, position)
    LEFT JOIN {ACTIVE_ORDERS} USING (priority) GROUP BY ALL"""

CATEGORY_COUNTS = f"""
    SELECT product_category AS category, count(*) AS count,
        row_number() OVER (ORDER BY count(*) DESC, product_category)::INT AS position
    FROM {ACTIVE_ORDERS} WHERE product_category IS NOT NULL GROUP BY product_category"""

ORDER_RECORDS = f"""
    SELECT row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_id) AS position, order_id,
        buyer_name AS buyer, region, fulfillment_team AS team, priority, {nearest("to_ship", 10)} / 10 AS ship_time_hrs,
        sla_stage AS sla_status, bottleneck_stage, was_backordered
    FROM {ACTIVE_ORDERS} LEFT JOIN {bottlenecks_sql()} USING (order_id)"""

ON_TIME_RATE_BY_TIER = f"""
    SELECT priority, count(*) AS orders, count(*) FILTER (NOT is_late) AS on_time, {rate("NOT is_late")} AS on_time_rate
    FROM {ACTIVE_ORDERS} WHERE priority IS NOT NULL GROUP BY priority"""

CANCELLATION_RATE = f"""
    SELECT count(*) AS logged_orders, count(*) FILTER (was_cancelled = 1) AS cancelled_orders,
        {rate("was_cancelled = 1")} AS cancellation_rate
    FROM {logged()}"""

KPI_CUBE = f"""
    SELECT grouping(region, priority, fulfillment_team, product_category)::INT AS rolled_up,
        region, priority, fulfillment_team, product_category, count(*) AS orders, count(DISTINCT buyer_name) AS buyers,
        100 * avg((NOT is_late)::INT) AS on_time_rate, 100 * avg(was_backordered) AS backorder_rate,
        avg(to_deliver) / 100 AS avg_cycle_time_hrs
    FROM {ACTIVE_ORDERS} GROUP BY CUBE (region, priority, fulfillment_team, product_category) HAVING count(*) > 0"""

ROLLING_ON_TIME_RATE = f"""
    WITH placed AS (
        SELECT fulfillment_team AS team, order_date::DATE AS day, 100 * (NOT is_late)::INT AS score FROM {ACTIVE_ORDERS}),
    calendar AS (
        SELECT team, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
        FROM placed WHERE team IS NOT NULL GROUP BY team)
    SELECT c.team, date, count(*) FILTER (day = date) AS orders, count(*) FILTER (day > date - 7) AS orders_7d,
        count(day) AS orders_28d, avg(score) FILTER (day > date - 7) AS on_time_rate_7d, avg(score) AS on_time_rate_28d
    FROM calendar c LEFT JOIN placed p ON p.team = c.team AND day BETWEEN date - 27 AND date GROUP BY c.team, date"""

ON_TIME_RATE_SHIFT = f"""
    WITH placed AS (
        SELECT fulfillment_team AS team, strftime(order_date, '%Y-%m') AS order_month, priority,
            100 * (NOT is_late)::INT AS score, dense_rank() OVER (PARTITION BY team ORDER BY order_month) AS n
        FROM {ACTIVE_ORDERS} WHERE fulfillment_team IS NOT NULL AND order_date IS NOT NULL),
    compared AS (
        SELECT *, (SELECT avg(score) FROM placed WHERE team = p.team AND n = p.n - 1) AS previous,
            (SELECT avg(score) FROM placed
                WHERE team = p.team AND n = p.n - 1 AND priority IS NOT DISTINCT FROM p.priority) AS previous_in_tier
        FROM placed p)
    SELECT team, order_month, count(*) AS orders, avg(score) AS on_time_rate, avg(score - previous) AS change,
        avg(coalesce(previous_in_tier, previous) - previous) AS mix_effect,
        avg(score - coalesce(previous_in_tier, previous)) AS pace_effect
    FROM compared GROUP BY team, order_month"""

LEAD_TIME_PERCENTILES = f"""
    WITH times AS (
        SELECT region, priority, unnest(['Confirmed', 'Shipped', 'Delivered']) AS milestone,
            unnest([to_confirm, to_ship, to_deliver]) / 100 AS hours
        FROM {ACTIVE_ORDERS} WHERE region IS NOT NULL AND priority IS NOT NULL),
    sorted AS (
        SELECT region, priority, milestone, count(*) AS n, list(hours ORDER BY hours) AS hours
        FROM times WHERE hours IS NOT NULL GROUP BY ALL)
    SELECT region, priority, milestone, n AS orders, hours[(50 * n + 99) // 100] AS p50_hours,
        hours[(90 * n + 99) // 100] AS p90_hours, hours[(99 * n + 99) // 100] AS p99_hours, hours[n] AS max_hours
    FROM sorted"""
