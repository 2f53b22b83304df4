"""Expected results of the ``live`` queries once all streaming input is processed, in DuckDB SQL."""

from stagewise.plans.common_sql import (
    DUE_AT,
    NOW,
    distinct_entries,
    exact_hours,
    fact,
    logged,
    stage_intervals_sql,
    order_summaries_sql,
)

LANDED_LOG = f"SELECT *, timestamp::DATE AS event_date FROM {distinct_entries()}"

ORDER_STATUS = f"""
    SELECT order_id, arg_max(stage, rn) AS current_stage, max(timestamp) AS stage_since,
        min(timestamp) AS first_seen_at, count(*) AS log_rows, bool_or(stage = 'Backordered')::INT AS was_backordered,
        bool_or(stage = 'Cancelled')::INT AS was_cancelled
    FROM {stage_intervals_sql()} WHERE stage IS NOT NULL AND timestamp IS NOT NULL GROUP BY order_id"""

LIVE_FACT = f"""
    SELECT order_id, fulfillment_team, priority, order_date, time_to_confirm_hours, time_to_ship_hours,
        time_to_deliver_hours, was_backordered, sla_stage
    FROM {fact()}"""

HOURLY_THROUGHPUT = """
    SELECT date_trunc('hour', timestamp) AS hour_start, coalesce(fulfillment_team, 'Unassigned') AS team, stage,
        count(*) AS entries, min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM raw_logs LEFT JOIN raw_orders USING (order_id)
    WHERE stage IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"""

SLA_ALERTS = f"""
    SELECT order_id, fulfillment_team, priority, {DUE_AT} AS due_at, least(shipped_at, cancelled_at) AS resolved_at,
        CASE resolved_at WHEN shipped_at THEN 'Shipped' WHEN cancelled_at THEN 'Cancelled' ELSE 'Open' END AS outcome
    FROM raw_orders LEFT JOIN {order_summaries_sql()} USING (order_id)
    WHERE due_at < {NOW} AND (resolved_at IS NULL OR resolved_at > due_at)"""

SLIDING_BREACH_RATE = f"""
    SELECT time_bucket(INTERVAL 6 HOUR, shipped_at) - to_hours(earlier) AS period_start, fulfillment_team AS team,
        count(*) AS shipments, count(*) FILTER (is_late) AS breached, 100 * avg(is_late::INT) AS breach_rate
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM {logged()})
    WHERE fulfillment_team IS NOT NULL AND to_ship IS NOT NULL GROUP BY period_start, team"""

LIVE_INTERVALS = f"""
    SELECT order_id, stage AS from_stage, next_stage AS to_stage, timestamp AS entered_at, next_at AS exited_at,
        length / 100 AS hours_in_stage
    FROM {stage_intervals_sql(distinct_entries("log_updates"))} WHERE next_stage IS NOT NULL"""

DELIVERY_LATENESS = f"""
    WITH judged AS (
        SELECT *, (SELECT max(timestamp) FROM log_updates WHERE batch_no < u.batch_no) - INTERVAL 24 HOUR AS cutoff
        FROM log_updates u)
    SELECT batch_no, cutoff, count(timestamp) - count(*) FILTER (timestamp < cutoff) AS accepted_rows,
        count(*) FILTER (timestamp < cutoff) AS late_rows, count(*) - count(timestamp) AS untimed_rows,
        count(DISTINCT order_id) FILTER (timestamp < cutoff) AS late_orders,
        max({exact_hours("timestamp", "received_at")}) AS max_delay_hours
    FROM judged GROUP BY batch_no, cutoff"""
