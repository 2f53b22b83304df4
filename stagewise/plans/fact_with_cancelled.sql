-- The order fact table with cancelled orders kept, in Spark SQL over raw_orders and raw_logs.
--
-- A standing order can hold a third of the log, so no step sorts all rows of a crowded order. A sample shows
-- where the log is crowded: such an order is cut into hours, such an hour into seconds, and such a second into
-- tenths of a millisecond. These slices are summarised one by one and joined up last. Any other order is a single
-- slice, and its rows are shuffled once. The sample decides only how the work is spread, never a result.

WITH placed AS (
    SELECT
        order_id,
        timestamp AS at,
        stage,
        (timestamp - timestamp_ntz'0001-01-01') div INTERVAL 100 MICROSECONDS AS tick,
        xxhash64(order_id) AS in_order,
        xxhash64(in_order, tick div 36000000) AS in_hour,
        xxhash64(in_hour, tick div 10000) AS in_second
    FROM raw_logs
    WHERE order_id IS NOT NULL
),

-- Each row is in three cells, so this list has every cell with over a ten-thousandth of a large log.
crowded AS (
    SELECT cell, count(*) AS sampled
    FROM (SELECT explode(array(in_order, in_hour, in_second)) AS cell
          FROM placed TABLESAMPLE (0.1 PERCENT) REPEATABLE (1))
    GROUP BY cell
    HAVING sampled >= 10
    ORDER BY sampled DESC, cell
    LIMIT 30000
),

-- Copies of one row cannot be parted by time, so in a crowded order they are counted first.
counted AS (
    SELECT order_id, 0L AS slice, at, stage, 1L AS copies
    FROM placed ANTI JOIN crowded ON cell = in_order
    UNION ALL
    SELECT
        order_id,
        tick - tick % CASE WHEN hours.cell IS NULL THEN 36000000 WHEN seconds.cell IS NULL THEN 10000 ELSE 1 END,
        at,
        stage,
        count(*)
    FROM placed SEMI JOIN crowded ON cell = in_order
    LEFT JOIN crowded hours ON hours.cell = in_hour
    LEFT JOIN crowded seconds ON seconds.cell = in_second
    GROUP BY ALL
),

-- Two copies of a row are enough to give its interval of length zero. `turn` orders rows of equal time.
positioned AS (
    SELECT
        order_id,
        slice,
        at,
        coalesce(pmod(array_position(
            array('Received', 'Confirmed', 'Processing', 'Picking', 'Packed', 'Shipped', 'Delivered',
                  'Backordered', 'Cancelled'),
            stage) - 1, 10), 10) AS turn,
        stage,
        explode(if(copies > 1, array(1, 2), array(1))) AS copy
    FROM counted
),

followed AS (
    SELECT *, lead(at) OVER within_slice AS next_at, lead(stage) OVER within_slice AS next_stage
    FROM positioned
    WINDOW within_slice AS (PARTITION BY order_id, slice ORDER BY at, turn, stage)
),

-- A `stay` sorts longest first in hundredths of an hour, unknown lengths last, and ties in log order.
slices AS (
    SELECT
        order_id,
        slice,
        min((at, turn, stage)) AS opening,
        max((at, turn, stage)) AS closing,
        min((coalesce(-((bigint(next_at - at) + 18) div 36), 1) AS shortness, at, turn, stage))
            FILTER (WHERE next_stage IS NOT NULL AND stage NOT IN ('Backordered', 'Cancelled', 'Delivered')) AS stay,
        min(at) FILTER (WHERE stage = 'Confirmed') AS confirmed,
        min(at) FILTER (WHERE stage = 'Shipped') AS shipped,
        min(at) FILTER (WHERE stage = 'Delivered') AS delivered,
        bool_or(stage <=> 'Backordered') AS held,
        bool_or(stage <=> 'Cancelled') AS stopped
    FROM followed
    GROUP BY order_id, slice
),

bridged AS (
    SELECT *, lead(opening) OVER (PARTITION BY order_id ORDER BY slice) AS reopening
    FROM slices
),

histories AS (
    SELECT
        order_id,
        min(least(stay, if(
            reopening.stage IS NOT NULL AND closing.stage NOT IN ('Backordered', 'Cancelled', 'Delivered'),
            (coalesce(-((bigint(reopening.at - closing.at) + 18) div 36), 1) AS shortness,
             closing.at, closing.turn, closing.stage),
            NULL))) AS longest,
        min(confirmed) AS confirmed,
        min(shipped) AS shipped,
        min(delivered) AS delivered,
        bool_or(held) AS held,
        bool_or(stopped) AS stopped
    FROM bridged
    GROUP BY order_id
)

SELECT
    order_id, buyer_name, region, fulfillment_team, priority, product_category,
    order_value_usd, total_units, order_date,
    double(round((confirmed - order_date)::decimal(18, 6) / 3600, 2)) AS time_to_confirm_hours,
    double(round((shipped - order_date)::decimal(18, 6) / 3600, 2)) AS time_to_ship_hours,
    double(round((delivered - order_date)::decimal(18, 6) / 3600, 2)) AS time_to_deliver_hours,
    int(held) AS was_backordered,
    int(stopped) AS was_cancelled,
    if(shipped > order_date + INTERVAL 1 HOUR * decode(priority, 'Critical', 24, 'Expedited', 48, 72),
       'Breached', 'On-Time') AS sla_stage,
    int(sla_stage = 'Breached') AS sla_breached,
    longest.stage AS bottleneck_stage
FROM raw_orders JOIN histories USING (order_id);

-- End the query with WHERE NOT stopped to get the standard fact table.
