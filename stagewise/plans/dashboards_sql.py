"""DuckDB reference queries for ``dashboards``."""

from stagewise.plans.common_sql import ACTIVE_ORDERS, bottlenecks_sql, nearest, rate

_SELECTED_ORDERS = f"""(
    SELECT view_id, o.* FROM saved_views JOIN {ACTIVE_ORDERS} o
    ON (regions IS NULL OR list_contains(regions, region))
        AND (priorities IS NULL OR list_contains(priorities, priority))
        AND (teams IS NULL OR list_contains(teams, fulfillment_team))
        AND (date_from IS NULL OR order_date >= date_from) AND (date_to IS NULL OR order_date < date_to + 1))"""

VIEW_KPIS = f"""
    SELECT view_id, (SELECT count(*) FROM {ACTIVE_ORDERS}) AS total_orders, count(order_id) AS selected_orders,
        count(*) FILTER (was_cancelled = 0) AS active_orders, count(*) FILTER (was_cancelled = 1) AS cancelled_orders,
        100 * avg((NOT is_late)::INT) AS on_time_rate, 100 * avg(was_backordered) AS backorder_rate,
        avg(to_deliver) / 100 AS avg_cycle_time_hrs, format('{{:,}}', selected_orders) AS orders_label,
        if(selected_orders > 0, printf('%.1f%%', {rate("NOT is_late")}), NULL) AS on_time_label,
        if(selected_orders > 0, printf('%.1f%%', {rate("was_backordered = 1")}), NULL) AS backorder_label,
        {nearest("sum(to_deliver)", "100 * count(to_deliver)")} || ' hrs' AS cycle_label
    FROM saved_views LEFT JOIN {_SELECTED_ORDERS} USING (view_id) GROUP BY view_id"""

VIEW_TEAM_SHIP_TIME = f"""
    SELECT view_id, fulfillment_team AS team, avg(to_ship) / 100 AS avg_hours,
        row_number() OVER (PARTITION BY view_id ORDER BY avg(to_ship) NULLS LAST, fulfillment_team)::INT AS position
    FROM {_SELECTED_ORDERS} WHERE fulfillment_team IS NOT NULL GROUP BY view_id, fulfillment_team"""

VIEW_DAILY_VOLUME = f"""
    SELECT view_id, order_date::DATE AS date, count(*) AS orders
    FROM {_SELECTED_ORDERS} WHERE order_date IS NOT NULL GROUP BY ALL"""

VIEW_SLA_COUNTS = f"""
    SELECT view_id, priority, sla_stage AS sla_status, count(*) AS count,
        coalesce(list_position(['Critical', 'Expedited', 'Standard'], priority), 4) AS priority_rank
    FROM {_SELECTED_ORDERS} WHERE priority IS NOT NULL GROUP BY ALL"""

VIEW_CATEGORY_SHARE = f"""
    SELECT view_id, product_category AS category, count(*) AS count,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY view_id) AS pct
    FROM {_SELECTED_ORDERS} WHERE product_category IS NOT NULL GROUP BY view_id, product_category"""

VIEW_DETAIL = f"""
    SELECT view_id, nullif(order_id, '') AS order_id, nullif(buyer_name, '') AS buyer_name,
        nullif(region, '') AS region, nullif(fulfillment_team, '') AS fulfillment_team,
        nullif(priority, '') AS priority, to_ship / 100 AS time_to_ship_hours, sla_stage AS sla_status,
        nullif(bottleneck_stage, '') AS bottleneck_stage, was_backordered
    FROM {_SELECTED_ORDERS} LEFT JOIN {bottlenecks_sql()} USING (order_id)"""

FILTER_OPTIONS = f"""
    WITH choices AS (
        SELECT unnest(['region', 'team', 'priority', 'date']) AS dimension, unnest([
            list_sort(list_distinct(list(region))), list_sort(list_distinct(list(fulfillment_team))),
            ['Critical', 'Expedited', 'Standard'], [min(order_date)::DATE::VARCHAR, max(order_date)::DATE::VARCHAR]
        ]) AS choice FROM {ACTIVE_ORDERS})
    FROM (SELECT dimension, generate_subscripts(choice, 1)::INT AS position, unnest(choice) AS value FROM choices)
    WHERE value IS NOT NULL"""
