"""DuckDB reference SQL for the queries in ``stages``."""

from stagewise.plans.common_sql import (
    ACTIVE_ORDERS,
    hundredths,
    bottlenecks_sql,
    micros,
    rounded_mean,
    stage_intervals_sql,
    order_summaries_sql,
)

EVENT_SEQUENCE = f"SELECT order_id, stage, timestamp, rn FROM {stage_intervals_sql()}"

STAGE_INTERVALS = f"""
    SELECT order_id, rn, stage AS from_stage, next_stage AS to_stage, timestamp AS entered_at, next_at AS exited_at,
        length / 100 AS hours_in_stage
    FROM {stage_intervals_sql()}"""

STAGE_RANKING = f"""
    SELECT order_id, stage AS from_stage, timestamp AS entered_at, length / 100 AS hours_in_stage,
        row_number() OVER (PARTITION BY order_id ORDER BY length DESC NULLS LAST, rn) AS stage_rank
    FROM {stage_intervals_sql()} WHERE is_work AND next_stage IS NOT NULL"""

ORDER_TIMELINE = f"""
    SELECT order_id, confirmed_at, shipped_at, delivered_at, was_backordered, was_cancelled,
        sum(if(is_work, length, 0)) / 100 AS total_active_hours
    FROM {order_summaries_sql()} JOIN {stage_intervals_sql()} USING (order_id) GROUP BY ALL"""

USER_BOTTLENECKS = f"""
    WITH visits AS (
        SELECT *, row_number() OVER journey AS rn,
            if(event_type <> 'error', {hundredths("ts", "lead(ts) OVER journey")}, NULL) AS worked
        FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
        WINDOW journey AS (PARTITION BY user_id ORDER BY ts, event_id, event_type))
    SELECT user_id, count(*) AS events, min(ts) FILTER (event_type = 'signup') AS signup_at,
        min(ts) FILTER (event_type = 'purchase') AS purchase_at, bool_or(event_type = 'error')::INT AS had_error,
        coalesce(sum(worked), 0) / 100 AS active_hours,
        first(event_type ORDER BY worked DESC, rn) FILTER (worked IS NOT NULL) AS bottleneck_stage,
        max(worked) / 100 AS bottleneck_hours
    FROM visits GROUP BY user_id"""

TEAM_STAGE_BOTTLENECKS = f"""
    SELECT fulfillment_team AS team, stage, count(*) AS intervals, {rounded_mean("length")} AS avg_hours,
        count(bottleneck_stage) AS bottleneck_orders
    FROM {ACTIVE_ORDERS} JOIN {stage_intervals_sql()} USING (order_id) LEFT JOIN {bottlenecks_sql()} USING (order_id, rn)
    WHERE is_work AND next_stage IS NOT NULL AND fulfillment_team IS NOT NULL GROUP BY fulfillment_team, stage"""

DWELL_TIMES = f"""
    SELECT order_id, fulfillment_team AS team, region, order_date, stage,
        sum({micros("timestamp", "next_at")})::BIGINT AS micros
    FROM raw_orders JOIN {stage_intervals_sql()} USING (order_id)
    WHERE fulfillment_team IS NOT NULL AND timestamp IS NOT NULL AND next_at IS NOT NULL
        AND stage IN ('Received', 'Confirmed', 'Processing', 'Picking', 'Packed', 'Shipped')
    GROUP BY ALL"""

DWELL_OUTLIERS = f"""
    WITH dwells AS ({DWELL_TIMES}),
    sorted AS (SELECT team, stage, count(*) AS n, list(micros ORDER BY micros) AS ascending FROM dwells GROUP BY ALL),
    fences AS (SELECT team, stage, 4 * ascending[(3 * n + 3) // 4] - 3 * ascending[(n + 3) // 4] AS fence FROM sorted)
    SELECT order_id, stage, team, micros / 3600e6 AS dwell_hours, fence / 3600e6 AS fence_hours
    FROM dwells JOIN fences USING (team, stage) WHERE micros > fence"""

CHANGE_POINTS = f"""
    WITH daily AS (
        SELECT team, stage, order_date::DATE AS day, list(micros ORDER BY micros)[(count(*) + 1) // 2] / 3600e6 AS hours
        FROM ({DWELL_TIMES}) WHERE order_date IS NOT NULL GROUP BY team, stage, day),
    splits AS (
        SELECT team, stage, count(*) AS days, cut.day AS change_date,
            avg(d.hours) FILTER (d.day < cut.day) AS before_hours,
            avg(d.hours) FILTER (d.day >= cut.day) AS after_hours,
            count(*) FILTER (d.day < cut.day) AS earlier,
            earlier * var_pop(d.hours) FILTER (d.day < cut.day)
                + (days - earlier) * var_pop(d.hours) FILTER (d.day >= cut.day) AS deviation
        FROM daily cut JOIN daily d USING (team, stage) GROUP BY team, stage, cut.day)
    SELECT DISTINCT ON (team, stage) * EXCLUDE (earlier, deviation) FROM splits
    WHERE earlier >= 7 AND days - earlier >= 7 ORDER BY team, stage, round(deviation, 9), change_date"""
