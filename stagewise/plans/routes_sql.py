"""Expected results of the ``routes`` queries, in DuckDB SQL."""

from stagewise.plans.common_sql import (
    KNOWN_STAGES,
    ROUTE,
    distinct_entries,
    exact_hours,
    logged,
    stage_intervals_sql,
    order_summaries_sql,
)

_TRANSITIONS = stage_intervals_sql(distinct_entries())
_DWELL_HOURS = exact_hours("timestamp", "next_at")

STAGE_TRANSITIONS = f"""
    SELECT stage AS from_stage, next_stage AS to_stage, count(*) AS transitions, count(DISTINCT order_id) AS orders,
        avg({_DWELL_HOURS}) AS avg_hours, max({_DWELL_HOURS}) AS max_hours,
        count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share
    FROM {_TRANSITIONS} WHERE next_stage IS NOT NULL GROUP BY stage, next_stage"""

ROUTE_VARIANTS = f"""
    WITH marked AS (SELECT *, rn = min(rn) OVER (PARTITION BY order_id, stage) AS is_first FROM {_TRANSITIONS}),
    taken AS (
        SELECT string_agg(stage, ' > ' ORDER BY rn) FILTER (is_first) AS variant,
            {exact_hours("min(timestamp)", "max(timestamp)")} AS span
        FROM marked GROUP BY order_id)
    SELECT variant, count(*) AS orders, 100 * count(*) / sum(count(*)) OVER () AS pct, avg(span) AS avg_span_hours,
        row_number() OVER (ORDER BY count(*) DESC, variant)::INT AS position
    FROM taken GROUP BY variant"""

_ROUTE_TRANSITIONS = stage_intervals_sql(
    f"(FROM {distinct_entries()} WHERE list_contains({ROUTE}, stage))"
)
ROUTE_CONFORMANCE = f"""
    WITH backward AS (
        SELECT order_id, count(*) AS steps FROM {_ROUTE_TRANSITIONS}
        WHERE list_position({ROUTE}, next_stage) < list_position({ROUTE}, stage) GROUP BY order_id),
    seen AS (
        SELECT order_id, list(DISTINCT stage) AS stages, coalesce(max(list_position({ROUTE}, stage)), 0) AS furthest,
            count(list_position({ROUTE}, stage)) - count(DISTINCT list_position({ROUTE}, stage)) AS reentries,
            count(*) FILTER (timestamp > cancelled_at) AS entries_after_cancel,
            count(*) FILTER (NOT list_contains({KNOWN_STAGES}, stage)) AS unknown_entries
        FROM {distinct_entries()} JOIN {order_summaries_sql()} USING (order_id) GROUP BY order_id)
    SELECT order_id, [s FOR s IN {ROUTE}[1:furthest] IF NOT list_contains(stages, s)] AS skipped_stages, reentries,
        coalesce(steps, 0) AS backward_steps, entries_after_cancel, unknown_entries,
        greatest(len(skipped_stages), reentries, backward_steps, entries_after_cancel, unknown_entries) = 0 AS conforms
    FROM seen LEFT JOIN backward USING (order_id)"""

STAGE_FUNNEL = f"""
    WITH progress AS (
        SELECT date_trunc('week', order_date)::DATE AS week_start, max(list_position({ROUTE}, stage)) - 1 AS furthest,
            'Cancelled' IN list(stage) AS cancelled
        FROM raw_orders LEFT JOIN raw_logs USING (order_id) WHERE order_date IS NOT NULL GROUP BY order_id, order_date)
    SELECT week_start, stage_index, stage, count(*) AS cohort_orders,
        count(*) FILTER (furthest >= stage_index) AS reached,
        count(*) FILTER (furthest = stage_index AND cancelled) AS cancelled_here,
        count(*) FILTER (furthest = stage_index AND NOT cancelled) AS resting_here,
        100 * reached / cohort_orders AS reached_pct
    FROM (SELECT *, unnest(range(7))::INT AS stage_index, unnest({ROUTE}) AS stage FROM progress)
    GROUP BY week_start, stage_index, stage"""

CANCELLATION_LOSS = f"""
    WITH cancelled AS (
        SELECT *, (SELECT max(list_position({ROUTE}, stage)) FROM raw_logs l
            WHERE l.order_id = o.order_id AND timestamp <= cancelled_at) AS furthest
        FROM {logged()} o WHERE was_cancelled = 1)
    SELECT coalesce({ROUTE}[furthest], 'Unknown') AS last_stage, product_category, count(*) AS orders,
        count(*) FILTER (was_backordered = 1) AS backordered_orders,
        coalesce(sum(order_value_usd) FILTER (isfinite(order_value_usd)), 0) AS value_usd,
        avg({exact_hours("order_date", "cancelled_at")}) AS avg_hours_to_cancel
    FROM cancelled GROUP BY last_stage, product_category"""

HOLD_ATTRIBUTION = rf"""
    WITH holds AS (
        SELECT order_id, timestamp AS ended_at,
            regexp_extract(min(notes), '(?s)^Waited ([0-9]+(?:\.[0-9]+)?) hrs: (.*)$', ['hours', 'reason']) AS said
        FROM raw_logs WHERE stage = 'Backordered' GROUP BY order_id, timestamp)
    SELECT stage AS held_stage, if(said.hours <> '', said.reason, NULL) AS reason, count(*) AS holds,
        avg({_DWELL_HOURS}) AS avg_wait_hours, avg(nullif(said.hours, '')::DOUBLE) AS avg_stated_hours
    FROM holds JOIN {stage_intervals_sql()} s ON s.order_id = holds.order_id AND next_at = ended_at AND timestamp < ended_at
    GROUP BY ALL"""

DAILY_BACKLOG = f"""
    WITH midnights AS (
        SELECT unnest(generate_series(min(timestamp)::DATE + 1, max(timestamp)::DATE + 1, INTERVAL 1 DAY)) AS midnight
        FROM raw_logs)
    SELECT midnight::DATE - 1 AS date, fulfillment_team AS team, stage, count(*) AS orders,
        max({exact_hours("timestamp", "midnight")}) AS oldest_hours
    FROM {_TRANSITIONS} JOIN raw_orders USING (order_id)
    JOIN midnights ON timestamp < midnight AND midnight <= coalesce(next_at, 'infinity')
    WHERE fulfillment_team IS NOT NULL AND list_contains({ROUTE}[1:6] || ['Backordered'], stage) GROUP BY ALL"""

TEAM_LOAD_AT_ORDER = f"""
    WITH queued AS (
        SELECT order_id, fulfillment_team AS team, order_date, priority,
            coalesce(least(shipped_at, cancelled_at), 'infinity') AS left_at
        FROM raw_orders LEFT JOIN {order_summaries_sql()} USING (order_id)
        WHERE fulfillment_team IS NOT NULL AND order_date IS NOT NULL)
    SELECT o.order_id, o.team, o.order_date, count(ahead.order_id) AS orders_ahead,
        count(*) FILTER (ahead.priority = 'Critical') AS critical_ahead
    FROM queued o LEFT JOIN queued ahead
        ON ahead.team = o.team AND ahead.order_date < o.order_date AND ahead.left_at > o.order_date
    GROUP BY ALL"""
