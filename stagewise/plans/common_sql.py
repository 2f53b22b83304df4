"""DuckDB SQL fragments shared by the ``_sql`` modules.

The reference queries compute each result as directly as possible, with whole-group windows and correlated
subqueries, so that they are independent of the Spark implementations they verify.
"""

ROUTE = "['Received', 'Confirmed', 'Processing', 'Picking', 'Packed', 'Shipped', 'Delivered']"
KNOWN_STAGES = f"({ROUTE} || ['Backordered', 'Cancelled'])"
LOG_ORDER = f"timestamp NULLS FIRST, list_position({KNOWN_STAGES}, stage) NULLS LAST, stage NULLS LAST"
DUE_AT = "(order_date + to_hours(CASE priority WHEN 'Critical' THEN 24 WHEN 'Expedited' THEN 48 ELSE 72 END))"
NOW = "(SELECT max(timestamp) FROM raw_logs)"

ORDER_COLUMNS = """order_id, buyer_name, region, fulfillment_team, priority, product_category,
    order_date, order_value_usd, total_units"""
LOG_COLUMNS = "order_id, stage, timestamp, event, notes"
UPDATED_LOG = f"(SELECT {LOG_COLUMNS} FROM raw_logs UNION ALL SELECT {LOG_COLUMNS} FROM log_updates)"


def nearest(numerator: str, denominator: str | int) -> str:
    """Return SQL for integer division rounded half away from zero; null if the denominator is 0."""
    return f"(sign({numerator})::BIGINT * ((2 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)))"


def micros(start: str, end: str) -> str:
    """Return SQL for the signed duration in microseconds."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def exact_hours(start: str, end: str) -> str:
    """Return SQL for the signed, unrounded duration in hours."""
    return f"({micros(start, end)} / 3600e6)"


def hundredths(start: str, end: str) -> str:
    """Return SQL for the signed duration in hundredths of an hour, rounded to an integer."""
    return nearest(micros(start, end), 36_000_000)


def rate(condition: str, denominator: str = "count(*)") -> str:
    """Return a SQL aggregate for the percentage of matching rows to one decimal; 0.0 if the denominator is 0."""
    return f"coalesce({nearest(f'1000 * count(*) FILTER ({condition})', denominator)} / 10, 0)"


def rounded_mean(duration: str) -> str:
    """Return a SQL aggregate for the mean in hours to one decimal, given integer hundredths of an hour."""
    return f"({nearest(f'sum({duration})', f'10 * count({duration})')} / 10)"


def distinct_entries(log: str = "raw_logs") -> str:
    """Return SQL for the deduplicated log entries with a non-null order ID, stage and timestamp."""
    return f"""(SELECT DISTINCT order_id, stage, timestamp FROM {log}
        WHERE order_id IS NOT NULL AND stage IS NOT NULL AND timestamp IS NOT NULL)"""


def stage_intervals_sql(log: str = "raw_logs") -> str:
    """Return SQL for each log row with its row number, next entry and interval ``length`` in hundredths of an hour."""
    return f"""(
        WITH numbered AS (
            SELECT order_id, stage, timestamp, row_number() OVER (PARTITION BY order_id ORDER BY {LOG_ORDER}) AS rn
            FROM {log} WHERE order_id IS NOT NULL)
        SELECT a.*, b.stage AS next_stage, b.timestamp AS next_at, {hundredths("a.timestamp", "b.timestamp")} AS length,
            a.stage NOT IN ('Backordered', 'Cancelled', 'Delivered') AS is_work
        FROM numbered a LEFT JOIN numbered b ON b.order_id = a.order_id AND b.rn = a.rn + 1)"""


def order_summaries_sql(log: str = "raw_logs") -> str:
    """Return SQL for one row per logged order, with its earliest milestone timestamps and status flags."""
    milestone_aggs = ", ".join(
        f"min(timestamp) FILTER (stage = '{stage}') AS {stage.lower()}_at"
        for stage in ("Received", "Confirmed", "Shipped", "Delivered", "Cancelled")
    )
    return f"""(
        SELECT order_id, {milestone_aggs}, max(timestamp) AS last_at,
            ('Backordered' IN list(stage))::INT AS was_backordered, ('Cancelled' IN list(stage))::INT AS was_cancelled
        FROM {log} WHERE order_id IS NOT NULL GROUP BY order_id)"""


def logged(orders: str = "raw_orders", log: str = "raw_logs") -> str:
    """Return SQL for logged orders with their summary, lead times in hundredths of an hour and standard SLA status."""
    return f"""(
        SELECT *, {hundredths("order_date", "confirmed_at")} AS to_confirm,
            {hundredths("order_date", "shipped_at")} AS to_ship,
            {hundredths("order_date", "delivered_at")} AS to_deliver,
            coalesce(shipped_at > {DUE_AT}, false) AS is_late, if(is_late, 'Breached', 'On-Time') AS sla_stage
        FROM {orders} JOIN {order_summaries_sql(log)} USING (order_id))"""


def bottlenecks_sql(log: str = "raw_logs", ended_by: str = "next_stage") -> str:
    """Return SQL for each order's longest work-stage interval among those with a non-null ``ended_by`` column."""
    return f"""(
        SELECT DISTINCT ON (order_id) order_id, rn, stage AS bottleneck_stage, length / 100 AS bottleneck_hours
        FROM {stage_intervals_sql(log)} WHERE is_work AND {ended_by} IS NOT NULL ORDER BY order_id, length DESC NULLS LAST, rn)"""


def fact(
    orders: str = "raw_orders", log: str = "raw_logs", keep: str = "was_cancelled = 0"
) -> str:
    """Return SQL for the standard fact table over ``orders`` and ``log``, filtered by the ``keep`` predicate."""
    return f"""(
        SELECT order_id, buyer_name, region, fulfillment_team, priority, product_category, order_value_usd,
            total_units, order_date, to_confirm / 100 AS time_to_confirm_hours, to_ship / 100 AS time_to_ship_hours,
            to_deliver / 100 AS time_to_deliver_hours, was_backordered, was_cancelled, sla_stage,
            is_late::INT AS sla_breached, bottleneck_stage
        FROM {logged(orders, log)} LEFT JOIN {bottlenecks_sql(log)} USING (order_id) WHERE {keep})"""


ACTIVE_ORDERS = f"(SELECT * FROM {logged()} WHERE was_cancelled = 0)"
SHIPPED_ORDERS = f"""(SELECT *, {exact_hours("order_date", "shipped_at")} AS ship_hours
    FROM {ACTIVE_ORDERS} WHERE to_ship IS NOT NULL)"""
EXTENDED_SLA_STATUS = """CASE WHEN is_late AND priority IN ('Critical', 'Expedited', 'Standard') THEN 'Breached'
    WHEN shipped_at IS NOT NULL THEN 'On-Time' END"""
