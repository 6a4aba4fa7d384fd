"""DuckDB reference queries for tests, giving each stream's expected output after all input is processed."""

from tiffin.plans.sql import (
    CLEANED_CTE,
    CLEANED_BRONZE_CTE,
    CURRENT_ON_TIME_RATES_CTE,
    DAILY_CTE,
    DELIVERIES_CTE,
    GATE_METRICS_CTE,
    HOURLY_CTE,
    LATEST_INGESTED_FIRST,
    LIFECYCLE_STATUSES,
    MERGED_CTE,
    PARSED_BRONZE_CTE,
    RAW_MESSAGES_CTE,
)

# All Bronze columns except the ingestion timestamp, which depends on when the job runs.
LANDED_MESSAGES = f"WITH {RAW_MESSAGES_CTE}, {PARSED_BRONZE_CTE} SELECT * EXCLUDE (_ingested_at) FROM bronze"

STREAMED_SILVER = f"WITH {CLEANED_BRONZE_CTE} FROM cleaned"

QUARANTINE = f"""
WITH {CLEANED_BRONZE_CTE}
SELECT * EXCLUDE (is_valid), concat_ws(',',
    if(order_id IS NULL, 'null_order_id', NULL), if(customer_id IS NULL, 'null_customer_id', NULL),
    if(event_ts_parsed IS NULL, 'bad_event_ts', NULL), if(order_value_usd < 0, 'negative_order_value', NULL),
    if(order_value_usd IS NULL, 'missing_order_value', NULL),
    if(raw_value IS NOT NULL AND coalesce(order_value_usd, eta_minutes, lat, lng) IS NULL
       AND coalesce(order_id, customer_id, restaurant_id, driver_id, status, event_ts, source) IS NULL,
       'malformed_json', NULL)) AS _reject_reason
FROM checked WHERE NOT is_valid"""

LAYER_TOTALS = f"""
WITH {MERGED_CTE},
layers AS (
    SELECT 'silver' AS layer, topic, kafka_partition, kafka_offset, eta_minutes FROM merged
    UNION ALL
    SELECT 'quarantine', topic, kafka_partition, kafka_offset, eta_minutes FROM checked WHERE NOT is_valid)
SELECT layer, topic, kafka_partition, count(*) AS row_count, count(DISTINCT kafka_offset) AS distinct_offsets,
       max(kafka_offset) AS max_offset, coalesce(sum(eta_minutes), 0)::BIGINT AS eta_sum
FROM layers GROUP BY ALL"""

DAILY_MART_FROM_MESSAGES = f"""
WITH {RAW_MESSAGES_CTE}, {PARSED_BRONZE_CTE}, {CLEANED_CTE}, silver AS (FROM cleaned), {HOURLY_CTE}, {DAILY_CTE}, {GATE_METRICS_CTE}
FROM daily
WHERE (SELECT out_of_range = 0 AND (SELECT floor(epoch(max(kafka_ts))) FROM raw) - newest_second <= 3600 FROM gate)"""

STREAMED_HOURLY_METRICS = (
    f"WITH {CLEANED_BRONZE_CTE}, silver AS (FROM cleaned), {HOURLY_CTE} FROM hourly"
)

SLIDING_CANCEL_RATE = """
SELECT restaurant_id, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS order_count,
       count(*) FILTER (status = 'CANCELED') AS canceled_count, canceled_count / order_count AS cancel_rate,
       canceled_count >= 2 AND cancel_rate >= 0.25 AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM silver_orders WHERE _ingested_at <= event_ts + INTERVAL 2 HOUR)
GROUP BY 1, 2"""

REJECTS_BY_SENDER = f"""
WITH {CLEANED_BRONZE_CTE}
SELECT date_trunc('hour', _ingested_at) AS window_start, source, count(*) AS row_count,
       row_count - count(order_id) AS null_order_id, row_count - count(customer_id) AS null_customer_id,
       row_count - count(event_ts_parsed) AS bad_event_ts,
       count(*) FILTER (order_value_usd < 0) AS negative_order_value,
       row_count - count(order_value_usd) AS missing_order_value, count(*) FILTER (NOT is_valid) AS rejected_rows,
       rejected_rows / row_count AS reject_rate, rejected_rows >= 3 AND reject_rate >= 0.25 AS alert
FROM checked GROUP BY 1, 2"""

ORDER_STATE = f"""
WITH {CLEANED_BRONZE_CTE}
SELECT order_id, status AS current_status, restaurant_id, driver_id, event_ts AS status_ts,
       min(event_ts) OVER (PARTITION BY order_id) AS first_event_ts,
       count(DISTINCT status) OVER (PARTITION BY order_id)::INT AS steps_seen,
       status NOT IN ('DELIVERED', 'CANCELED') AS is_open
FROM valid WHERE status IN {LIFECYCLE_STATUSES}
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY list_position({LIFECYCLE_STATUSES}, status) DESC, {LATEST_INGESTED_FIRST}) = 1"""

PAIRED_DELIVERIES = f"""
WITH {DELIVERIES_CTE}
SELECT order_id, restaurant_id, driver_id, created_ts, delivered_ts, quote AS eta_minutes,
       minutes AS actual_minutes, minutes - quote AS overrun_minutes
FROM deliveries
WHERE minutes <= 240 AND order_id IN (
    SELECT order_id FROM silver_orders WHERE status IN ('CREATED', 'DELIVERED')
    GROUP BY 1 HAVING max(_ingested_at) <= min(_ingested_at) + INTERVAL 24 HOUR)"""

OVERDUE_ORDERS = """
WITH due AS (
    SELECT order_id, restaurant_id, event_ts AS created_ts,
           greatest(_ingested_at, event_ts + to_minutes(coalesce(eta_minutes, 45)::BIGINT + 15)) AS due_ts
    FROM silver_orders WHERE status = 'CREATED')
SELECT d.*, CASE WHEN bool_or(status = 'PICKED_UP') THEN 'PICKED_UP'
                 WHEN bool_or(status = 'ACCEPTED') THEN 'ACCEPTED' ELSE 'CREATED' END AS last_status
FROM due d JOIN silver_orders s ON s.order_id = d.order_id AND s._ingested_at <= due_ts
WHERE due_ts < (SELECT max(_ingested_at) FROM silver_orders)
GROUP BY ALL HAVING count(*) FILTER (status IN ('DELIVERED', 'CANCELED')) = 0"""

DRIVER_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY driver_id ORDER BY event_ts) + INTERVAL 1 HOUR,
                       true) AS opens
    FROM silver_orders WHERE driver_id IS NOT NULL AND _ingested_at <= event_ts + INTERVAL 24 HOUR),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY driver_id ORDER BY event_ts) AS session_no FROM marked)
SELECT driver_id, min(event_ts) AS session_start, max(event_ts) AS last_event_ts, count(*) AS event_count,
       count(*) FILTER (status = 'DELIVERED') AS deliveries,
       sum(if(status = 'DELIVERED', order_value_usd, 0)) AS delivered_value
FROM numbered GROUP BY driver_id, session_no"""

DEDUPLICATED_MESSAGES = """
SELECT topic, msg_partition, msg_offset, msg_ts, decode(msg_key) AS kafka_key, decode(msg_value) AS raw_value
FROM order_messages
QUALIFY msg_value IS NULL OR coalesce(msg_ts > INTERVAL 1 HOUR + lag(msg_ts) OVER (
    PARTITION BY msg_key, msg_value ORDER BY msg_ts, topic, msg_partition, msg_offset), true)"""

ENRICHED_EVENTS = f"""
WITH {CURRENT_ON_TIME_RATES_CTE}
SELECT topic, kafka_partition, kafka_offset, order_id, status, restaurant_id, driver_id, eta_minutes,
       (SELECT count(*) FROM silver_orders s
        WHERE s.driver_id = b.driver_id AND s.status IN ('ACCEPTED', 'PICKED_UP')) AS driver_active_orders,
       (SELECT count(*) FROM silver_orders s
        WHERE s.restaurant_id = b.restaurant_id AND s.status IN ('CREATED', 'ACCEPTED')) AS restaurant_open_orders,
       coalesce(rate, 0.8) AS restaurant_on_time_rate_rolling
FROM bronze_orders b LEFT JOIN current_rates USING (restaurant_id)
WHERE order_id IS NOT NULL AND status IN ('CREATED', 'ACCEPTED', 'PICKED_UP')"""
