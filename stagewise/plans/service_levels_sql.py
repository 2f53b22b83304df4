"""DuckDB reference SQL for the queries in ``service_levels``."""

from stagewise.plans.common_sql import (
    ACTIVE_ORDERS,
    DUE_AT,
    EXTENDED_SLA_STATUS,
    NOW,
    ROUTE,
    SHIPPED_ORDERS,
    exact_hours,
    hundredths,
    logged,
    micros,
    rate,
    stage_intervals_sql,
)

RULE_COMPARISON = f"""
    SELECT priority, count(*) AS orders, count(*) - count(extended) AS no_verdict,
        count(*) FILTER (is_late AND extended = 'On-Time') AS flipped, {rate("NOT is_late")} AS default_rate,
        {rate("extended = 'On-Time'", "count(extended)")} AS extended_rate_known,
        {rate("extended = 'On-Time'")} AS extended_rate_all
    FROM (SELECT *, {EXTENDED_SLA_STATUS} AS extended FROM {ACTIVE_ORDERS}) GROUP BY priority"""

OVERDUE_OPEN_ORDERS = f"""
    WITH latest AS (SELECT order_id, stage, timestamp FROM {stage_intervals_sql()} WHERE timestamp IS NOT NULL AND next_at IS NULL),
    watched AS (
        SELECT *, {DUE_AT} AS due_at, {NOW} AS log_end FROM {ACTIVE_ORDERS}
        ANTI JOIN (FROM raw_logs WHERE stage IN ('Shipped', 'Delivered')) USING (order_id))
    SELECT order_id, fulfillment_team, priority, due_at, {hundredths("due_at", "log_end")} / 100 AS hours_overdue,
        stage AS current_stage, {hundredths("timestamp", "log_end")} / 100 AS idle_hours
    FROM watched LEFT JOIN latest USING (order_id) WHERE due_at < log_end"""

WORST_BREACHES = f"""
    SELECT fulfillment_team AS team, strftime(order_date, '%Y-%m') AS order_month,
        row_number() OVER (
            PARTITION BY team, order_month ORDER BY {micros(DUE_AT, "shipped_at")} DESC, order_id)::INT AS position,
        order_id, buyer_name, priority, {hundredths(DUE_AT, "shipped_at")} / 100 AS hours_over_limit
    FROM {ACTIVE_ORDERS} WHERE is_late AND fulfillment_team IS NOT NULL QUALIFY position <= 20"""

BREACH_BOTTLENECKS = f"""
    WITH slowest AS (
        SELECT order_id, first(stage ORDER BY length DESC NULLS LAST, rn) AS bottleneck_stage
        FROM {stage_intervals_sql()} JOIN {ACTIVE_ORDERS} USING (order_id)
        WHERE is_work AND timestamp < shipped_at AND next_stage IS NOT NULL GROUP BY order_id)
    SELECT fulfillment_team AS team, bottleneck_stage, count(*) AS breached,
        count(*) FILTER (was_backordered = 1) AS backordered,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY fulfillment_team) AS pct_of_team
    FROM {ACTIVE_ORDERS} LEFT JOIN slowest USING (order_id)
    WHERE is_late AND fulfillment_team IS NOT NULL GROUP BY fulfillment_team, bottleneck_stage"""

LIMIT_SWEEP = f"""
    SELECT priority, limit_hours, count(*) AS shipped_orders, count(*) FILTER (ship_hours > limit_hours) AS breached,
        100 * avg((ship_hours <= limit_hours)::INT) AS on_time_rate
    FROM (SELECT priority, ship_hours, unnest(range(6, 169, 6))::INT AS limit_hours FROM {SHIPPED_ORDERS})
    WHERE priority IS NOT NULL GROUP BY priority, limit_hours"""

SHIP_TIME_SURVIVAL = f"""
    WITH followed AS (
        SELECT priority, shipped_at IS NOT NULL AND NOT coalesce(cancelled_at < shipped_at, false) AS ships,
            {exact_hours("order_date", f"if(ships, shipped_at, coalesce(cancelled_at, {NOW}))")} AS duration
        FROM {logged()} WHERE priority IS NOT NULL AND last_at IS NOT NULL),
    hours AS (
        SELECT priority, ceil(duration)::BIGINT AS hour,
            sum(count(*)) OVER (PARTITION BY priority ORDER BY hour DESC)::BIGINT AS at_risk,
            count(*) FILTER (ships) AS shipped, count(*) FILTER (NOT ships) AS censored
        FROM followed WHERE duration >= 0 GROUP BY priority, hour)
    SELECT *, product(1 - shipped / at_risk) OVER (PARTITION BY priority ORDER BY hour) AS unshipped_share FROM hours"""

BACKORDER_IMPACT = f"""
    SELECT product_category, priority,
        count(*) FILTER (held) AS held_orders, count(*) FILTER (NOT held) AS clear_orders,
        avg(ship_hours) FILTER (held) AS held_ship_hours, avg(ship_hours) FILTER (NOT held) AS clear_ship_hours,
        100 * avg(is_late::INT) FILTER (held) AS held_breach_rate,
        100 * avg(is_late::INT) FILTER (NOT held) AS clear_breach_rate
    FROM (SELECT *, was_backordered = 1 AS held FROM {SHIPPED_ORDERS})
    WHERE product_category IS NOT NULL AND priority IS NOT NULL GROUP BY product_category, priority"""

BREACH_PATTERNS = f"""
    WITH RECURSIVE held AS (
        SELECT order_id, is_late, unnest([
            'buyer_name=' || buyer_name, 'fulfillment_team=' || fulfillment_team, 'priority=' || priority,
            'product_category=' || product_category, 'region=' || region, 'weekday=' || isodow(order_date)]) AS item
        FROM {ACTIVE_ORDERS}),
    subsets AS (
        SELECT order_id, is_late, [item] AS items FROM held WHERE item IS NOT NULL
        UNION ALL SELECT order_id, s.is_late, items || [item]
        FROM subsets s JOIN held USING (order_id) WHERE item > items[-1])
    SELECT items, count(*) AS orders, count(*) FILTER (is_late) AS breached, breached / orders AS confidence,
        confidence / (SELECT nullif(avg(is_late::INT), 0) FROM held) AS lift
    FROM subsets GROUP BY items HAVING 200 * count(*) >= (SELECT count(DISTINCT order_id) FROM held)"""

_CLIPPED_DURATION_MICROS = micros(
    "greatest(timestamp, order_date)", "least(next_at, shipped_at)"
)
BOTTLENECK_RELIEF = f"""
    WITH taken AS (
        SELECT *, fulfillment_team AS team, {micros(DUE_AT, "shipped_at")}::HUGEINT AS overdue
        FROM {SHIPPED_ORDERS} WHERE fulfillment_team IS NOT NULL),
    dwells AS (
        SELECT order_id, team, stage, overdue, sum(greatest({_CLIPPED_DURATION_MICROS}, 0)) AS dwell
        FROM taken JOIN {stage_intervals_sql()} USING (order_id)
        WHERE list_contains({ROUTE}[:5], stage) AND timestamp IS NOT NULL AND next_at IS NOT NULL
        GROUP BY ALL HAVING dwell > 0),
    medians AS (
        SELECT team, stage, quantile_disc(dwell, 0.5) AS own,
            (SELECT quantile_disc(dwell, 0.5) FROM dwells p WHERE p.stage = d.stage AND p.team <> d.team) AS peers
        FROM dwells d GROUP BY team, stage),
    teams AS (SELECT team, count(*) AS orders, count(*) FILTER (is_late) AS breached FROM taken GROUP BY team)
    SELECT team, stage, own / 3600e6 AS team_hours, peers / 3600e6 AS peer_hours, orders, breached,
        count(*) FILTER (overdue > 0 AND (overdue - dwell) * own + dwell * peers <= 0) AS avoided,
        sum(if(peers < own, dwell * (own - peers) / own, 0)) / 3600e6 AS saved_hours
    FROM dwells JOIN medians USING (team, stage) JOIN teams USING (team)
    GROUP BY team, stage, own, peers, orders, breached"""

MISSING_STAGES = f"""
    WITH entered AS (
        SELECT order_id, fulfillment_team AS team, list_position({ROUTE}, stage) AS place, min(timestamp) AS time
        FROM raw_orders JOIN raw_logs USING (order_id) WHERE place > 0 AND timestamp IS NOT NULL GROUP BY ALL),
    usual AS (
        SELECT a.team, a.place AS step, quantile_disc({micros("a.time", "b.time")}, 0.5) AS length
        FROM entered a JOIN entered b ON b.order_id = a.order_id AND b.place = a.place + 1 AND b.time > a.time
        GROUP BY ALL),
    spans AS (
        SELECT *, lead(place) OVER onward AS next_place, lead(time) OVER onward AS next_time
        FROM entered WINDOW onward AS (PARTITION BY order_id ORDER BY place) QUALIFY next_place > place + 1),
    shares AS (
        SELECT s.*, sum(coalesce(length, 3600000000)) OVER (PARTITION BY order_id, place ORDER BY s.step) AS part,
            sum(coalesce(length, 3600000000)) OVER (PARTITION BY order_id, place) AS whole
        FROM (SELECT *, unnest(range(place, next_place)) AS step FROM spans) s
        LEFT JOIN usual u ON u.team IS NOT DISTINCT FROM s.team AND u.step = s.step)
    SELECT order_id, {ROUTE}[step + 1] AS stage, {ROUTE}[place] AS from_stage, {ROUTE}[next_place] AS to_stage,
        if(next_time >= time,
            time + to_seconds(({micros("time", "next_time")} * part // (whole * 1000000))::BIGINT),
            NULL) AS estimated_at,
        CASE WHEN stage <> 'Shipped' THEN NULL WHEN estimated_at > {DUE_AT} THEN 'Breached'
            WHEN estimated_at <= {DUE_AT} THEN 'On-Time' END AS sla_stage
    FROM shares JOIN raw_orders USING (order_id) WHERE step + 1 < next_place"""
