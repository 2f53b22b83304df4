"""Expected results of the ``schedules`` queries, in DuckDB SQL."""

from stagewise.plans.common_sql import ROUTE, micros, nearest

_PLANNED_STEPS = f"""(
    SELECT *, stage_seconds[stage_index + 1]::BIGINT AS base_seconds,
        CASE WHEN stage = 'Delivered' THEN NULL
            WHEN stage = 'Processing' AND fulfillment_team = 'Team C' THEN 31
            WHEN stage = 'Shipped' THEN
                coalesce(MAP {{'Northeast': 7, 'Southeast': 9, 'Southwest': 12, 'West': 14}}[region], 10)
            ELSE 10 END AS tenths,
        base_seconds * tenths // 10 AS planned_seconds
    FROM (
        SELECT *, unnest(range(7))::INT AS stage_index, unnest({ROUTE}) AS stage
        FROM order_plans JOIN raw_orders USING (order_id)
        WHERE len(stage_seconds) = 6 AND len([s FOR s IN stage_seconds IF s >= 0]) = 6))"""

PLANNED_DURATIONS = f"""
    SELECT order_id, stage_index, stage, base_seconds, tenths / 10 AS factor, planned_seconds FROM {_PLANNED_STEPS}"""

PROJECTED_LOG = f"""
    WITH kept AS (
        SELECT *, if(hold_index BETWEEN 1 AND 4 AND hold_seconds > 0, hold_seconds::BIGINT, 0) AS wait,
            order_date + to_seconds(sum(coalesce(planned_seconds, 0)) OVER (PARTITION BY order_id ORDER BY stage_index)
                - coalesce(planned_seconds, 0)) AS unheld_at,
            unheld_at + to_seconds(if(stage_index >= hold_index, wait, 0)) AS resumed_at
        FROM {_PLANNED_STEPS}
        WHERE order_date IS NOT NULL AND stage_index <= if(cancel_index BETWEEN 1 AND 5, cancel_index, 6)),
    planned AS (
        SELECT order_id, 3 * stage_index AS turn, stage,
            unheld_at + to_seconds(if(stage_index > hold_index, wait, 0)) AS timestamp, 'stage_entered' AS event,
            NULL::VARCHAR AS notes FROM kept
        UNION ALL SELECT order_id, 3 * stage_index + 1, 'Backordered', resumed_at, 'backordered',
            printf('Delay %.1f hrs before resuming', {nearest("wait", 360)} / 10)
        FROM kept WHERE wait > 0 AND stage_index = hold_index
        UNION ALL SELECT order_id, 3 * stage_index + 2, 'Cancelled', resumed_at, 'cancelled',
            'Order cancelled at ' || stage
        FROM kept WHERE stage_index = cancel_index AND cancel_index BETWEEN 1 AND 5)
    SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY turn)::INT AS seq, stage, timestamp, event, notes
    FROM planned"""

PLAN_VS_ACTUAL = f"""
    WITH actual AS (SELECT order_id, stage, min(timestamp) AS actual_at FROM raw_logs GROUP BY ALL),
    slips AS (
        SELECT order_id, stage, timestamp AS planned_at, actual_at, {micros("timestamp", "actual_at")} AS slip,
            slip - lag(slip) OVER (PARTITION BY order_id ORDER BY seq) AS added
        FROM ({PROJECTED_LOG}) LEFT JOIN actual USING (order_id, stage) WHERE event = 'stage_entered')
    SELECT order_id, stage, planned_at, actual_at, {nearest("slip", 36_000_000)} / 100 AS slip_hours,
        {nearest("added", 36_000_000)} / 100 AS added_slip_hours
    FROM slips"""
