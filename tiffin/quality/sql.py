"""DuckDB reference SQL that the tests use to verify the quality queries."""

from tiffin.plans.sql import (
    CLEANED_BRONZE_CTE,
    DAILY_CTE,
    FACTS_CTE,
    GATE_METRICS_CTE,
    JSON_BODY,
    HAVERSINE_KM,
    LIFECYCLE_STATUSES,
    RAW_MESSAGES_CTE,
    STEPS_CTE,
    STORED_SILVER_CTE,
    HAS_VALID_COORDINATES,
)

GATE_CHECK_RESULTS = f"""
WITH {STORED_SILVER_CTE}, {GATE_METRICS_CTE}
SELECT 'not_null:order_id' AS check_name, null_orders = 0 AS passed, null_orders::DOUBLE AS observed,
       null_orders || ' null rows in order_id' AS detail FROM gate
UNION ALL SELECT 'not_null:customer_id', null_customers = 0, null_customers,
       null_customers || ' null rows in customer_id' FROM gate
UNION ALL SELECT 'unique:order_id', surplus_orders = 0, surplus_orders,
       surplus_orders || ' duplicate values in order_id' FROM gate
UNION ALL SELECT 'between:order_value_usd', out_of_range = 0, out_of_range,
       out_of_range || ' rows outside [0, 10000] for order_value_usd' FROM gate
UNION ALL SELECT 'freshness:event_ts', coalesce(lag <= 60, false), lag,
       coalesce(printf('latest row is %.1f min old (max allowed 60)', lag), 'no rows found') FROM gate"""

MART_TEST_FAILURES = f"""
WITH {STORED_SILVER_CTE}, {FACTS_CTE}, {DAILY_CTE},
tests(model_name, test_name, failures) AS (
    SELECT 'fct_eta_features', 'unique:order_id', count(*)
    FROM (SELECT order_id FROM facts GROUP BY 1 HAVING count(order_id) > 1)
    UNION ALL SELECT 'fct_eta_features', 'not_null:order_id', count(*) - count(order_id) FROM facts
    UNION ALL SELECT 'fct_eta_features', 'not_null:eta_minutes', count(*) - count(eta_minutes) FROM facts
    UNION ALL SELECT 'dim_restaurant_daily_performance', 'not_null:restaurant_id', count(*) - count(restaurant_id)
    FROM daily
    UNION ALL SELECT 'dim_restaurant_daily_performance', 'accepted_range:cancel_rate', count(*)
    FROM daily WHERE cancel_rate NOT BETWEEN 0 AND 1)
SELECT *, failures = 0 AS passed FROM tests"""

GOLD_FRESHNESS = """
WITH sources(source_name, max_loaded_at, landed, warn_after, error_after) AS (
    SELECT 'eta_model_features', max(event_ts), max(_ingested_at), 30, 120 FROM silver_orders
    UNION ALL
    SELECT 'restaurant_ops_metrics', date_trunc('hour', max(event_ts)) + INTERVAL 1 HOUR, max(_ingested_at), 90, 240
    FROM silver_orders)
SELECT source_name, delay_minutes, max_loaded_at,
       (epoch_us(landed) - epoch_us(max_loaded_at)) / 6e7 + delay_minutes AS age_minutes,
       CASE WHEN age_minutes IS NULL OR age_minutes > error_after THEN 'error'
            WHEN age_minutes > warn_after THEN 'warn' ELSE 'pass' END AS verdict
FROM (SELECT *, unnest([0, 60, 180, 360]) AS delay_minutes FROM sources)"""

LAYER_RECONCILIATION = f"""
WITH {CLEANED_BRONZE_CTE},
landed AS (
    SELECT _ingested_at::DATE AS ingest_date, topic, kafka_partition, count(*) AS bronze_rows,
           count(*) FILTER (NOT is_valid) AS quarantined_rows, count(*) FILTER (is_valid) AS valid_rows,
           count(*) FILTER (order_value_usd IS NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
                            AND event_ts_parsed IS NOT NULL) AS missing_value_only
    FROM checked GROUP BY ALL),
kept AS (
    SELECT _ingested_at::DATE AS ingest_date, topic, kafka_partition, count(*) AS n, sum(order_value_usd) AS value
    FROM cleaned GROUP BY ALL)
SELECT ingest_date, topic, kafka_partition, bronze_rows, quarantined_rows,
       valid_rows - coalesce(n, 0) AS superseded_rows, coalesce(n, 0) AS kept_rows, missing_value_only,
       coalesce(value, 0) AS kept_value
FROM landed LEFT JOIN kept USING (ingest_date, topic, kafka_partition)"""

OFFSET_GAPS = """
SELECT topic, kafka_partition, kafka_offset + 1 AS first_missing, lead(kafka_offset) OVER log - 1 AS last_missing,
       last_missing - kafka_offset AS missing_count, max(kafka_ts) AS ts_before,
       lead(min(kafka_ts)) OVER log AS ts_after
FROM bronze_orders GROUP BY topic, kafka_partition, kafka_offset
WINDOW log AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0"""

DUPLICATE_STEPS = """
SELECT order_id, status, count(*) AS row_count,
       count(DISTINCT (topic, kafka_partition, kafka_offset)) AS message_count,
       count(DISTINCT [raw_value]) AS body_count,
       CASE WHEN body_count > 1 THEN 'conflict' WHEN message_count > 1 THEN 'resend' ELSE 'reread' END AS cause,
       min(_ingested_at) AS first_ingested, max(_ingested_at) AS last_ingested
FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

LATENESS_BY_PARTITION = f"""
WITH {CLEANED_BRONZE_CTE},
late AS (
    SELECT topic, kafka_partition, greatest(0, max(epoch_us(event_ts_parsed)) OVER (
               PARTITION BY topic, kafka_partition ORDER BY kafka_offset
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(event_ts_parsed)) / 6e7 AS lateness
    FROM timed WHERE event_ts_parsed IS NOT NULL)
SELECT topic, kafka_partition, allowed_minutes, count(*) AS row_count,
       count(*) FILTER (lateness > allowed_minutes) AS late_rows, max(lateness) AS max_lateness_minutes
FROM (SELECT *, unnest([1, 10, 60, 360, 1440]) AS allowed_minutes FROM late) GROUP BY ALL"""

PAYLOAD_FIELDS = f"""
WITH {RAW_MESSAGES_CTE},
bodies AS (SELECT kafka_ts::DATE AS msg_date, {JSON_BODY} AS body FROM raw),
fields AS (SELECT *, unnest(list_distinct(json_keys(body))) AS field_name FROM bodies)
SELECT msg_date, field_name,
       CASE json_type(body, '$."' || field_name || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
           WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       field_name IN ('order_id', 'customer_id', 'restaurant_id', 'driver_id', 'status', 'order_value_usd',
                      'eta_minutes', 'lat', 'lng', 'event_ts', 'source') AS declared,
       count(*) AS message_count
FROM fields GROUP BY ALL
UNION ALL
SELECT msg_date, NULL, 'unreadable', false, count(*) FROM bodies WHERE body IS NULL GROUP BY 1"""

# All latencies per day and ingestion leg, used to validate the approximate percentiles.
INGEST_LATENCIES = f"""
WITH {CLEANED_BRONZE_CTE},
legs AS (
    SELECT _ingested_at, 'land' AS leg, (epoch_us(_ingested_at) - epoch_us(kafka_ts)) / 1e6 AS seconds FROM timed
    UNION ALL
    SELECT _ingested_at, 'send', (epoch_us(kafka_ts) - epoch_us(event_ts_parsed)) / 1e6 FROM timed)
SELECT _ingested_at::DATE AS ingest_date, leg, list(seconds ORDER BY seconds) AS ascending
FROM legs WHERE seconds IS NOT NULL GROUP BY ALL"""

LIFECYCLE_VIOLATIONS = f"""
WITH {STEPS_CTE},
found(order_id, violation) AS (
    SELECT order_id, 'unknown_status' FROM silver_orders WHERE status IS NULL OR status NOT IN {LIFECYCLE_STATUSES}
    UNION SELECT order_id, 'missing_step' FROM steps s
    WHERE (SELECT count(*) FROM steps e WHERE e.order_id = s.order_id AND e.step < if(s.step = 5, 2, s.step))
          < if(s.step = 5, 1, s.step - 1)
    UNION SELECT order_id, 'time_reversed' FROM steps e JOIN steps s USING (order_id)
    WHERE e.step < if(s.step = 5, 2, s.step) AND s.event_ts < e.event_ts
    UNION SELECT order_id, 'two_endings' FROM steps WHERE step >= 4 GROUP BY 1 HAVING count(*) = 2
    UNION SELECT order_id, 'no_driver' FROM steps WHERE step IN (2, 3, 4) AND driver_id IS NULL
    UNION SELECT order_id, 'mixed_parties' FROM silver_orders GROUP BY 1
    HAVING count(DISTINCT restaurant_id) > 1 OR count(DISTINCT customer_id) > 1)
SELECT order_id, violation, min(event_ts) AS first_event_ts
FROM found JOIN silver_orders USING (order_id) GROUP BY ALL"""

HISTORICAL_FRESHNESS = """
WITH span AS (SELECT min(_ingested_at) AS low, max(_ingested_at) AS high FROM silver_orders),
checks AS (SELECT unnest(generate_series(date_trunc('hour', low), high, INTERVAL 30 MINUTE)) AS check_ts FROM span)
SELECT check_ts, count(*) AS rows_seen,
       count(*) FILTER (epoch_us(check_ts) - epoch_us(_ingested_at) < 18e8) AS new_rows,
       max(event_ts) AS latest_event_ts, (epoch(check_ts) - floor(epoch(latest_event_ts))) / 60 AS lag_minutes,
       lag_minutes <= 60 AS passed
FROM checks JOIN silver_orders ON _ingested_at <= check_ts GROUP BY check_ts"""

VOLUME_ANOMALIES = """
WITH span AS (SELECT date_trunc('hour', min(event_ts)) AS low, max(event_ts) AS high FROM silver_orders),
grid AS (
    SELECT restaurant_id, low, unnest(generate_series(low, high, INTERVAL 1 HOUR)) AS window_start
    FROM (SELECT DISTINCT restaurant_id FROM silver_orders WHERE restaurant_id IS NOT NULL), span),
counts AS (
    SELECT restaurant_id, date_trunc('hour', event_ts) AS window_start, count(*) AS n
    FROM silver_orders WHERE status = 'CREATED' GROUP BY ALL),
hours AS (
    SELECT restaurant_id, window_start, low, coalesce(n, 0) AS order_count,
           sum(order_count) OVER (PARTITION BY restaurant_id, hour(window_start) ORDER BY window_start
                                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) / 7 AS expected_count
    FROM grid LEFT JOIN counts USING (restaurant_id, window_start))
SELECT * EXCLUDE (low), (order_count - expected_count) / sqrt(expected_count + 1) AS score, abs(score) > 3 AS anomalous
FROM hours WHERE window_start >= low + INTERVAL 168 HOUR AND order_count + expected_count > 0"""

PARTITION_BALANCE = """
WITH dated AS (SELECT *, msg_ts::DATE AS msg_date FROM order_messages),
top AS (
    SELECT msg_date, topic, msg_partition, msg_key, count(*) AS n FROM dated WHERE msg_key IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY msg_date, topic, msg_partition ORDER BY n DESC, msg_key DESC) = 1),
loads AS (
    SELECT msg_date, topic, msg_partition, count(*) AS messages,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS body_bytes
    FROM dated GROUP BY ALL)
SELECT loads.*, messages / avg(messages) OVER (PARTITION BY msg_date, topic) AS load_factor,
       decode(msg_key) AS top_key, n / messages AS top_key_share
FROM loads LEFT JOIN top USING (msg_date, topic, msg_partition)"""

POSITION_JUMPS = f"""
WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY event_ts, order_id, status) AS place
    FROM silver_orders WHERE status IN ('ACCEPTED', 'PICKED_UP', 'DELIVERED') AND {HAS_VALID_COORDINATES})
SELECT b.driver_id, b.order_id, b.status, b.event_ts, a.order_id AS previous_order_id,
       {HAVERSINE_KM} AS distance_km, (epoch_us(b.event_ts) - epoch_us(a.event_ts)) / 6e7 AS minutes
FROM seen a JOIN seen b ON b.driver_id = a.driver_id AND b.place = a.place + 1
WHERE distance_km > 1 AND distance_km > minutes * 2.5"""

SPELLING_VARIANTS = r"""
WITH counted AS (
    SELECT column_name, spelling, count(*) AS row_count,
           lower(regexp_replace(spelling, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS plain
    FROM (SELECT unnest(['status', 'restaurant_id', 'driver_id', 'customer_id', 'order_id']) AS column_name,
                 unnest([status, restaurant_id, driver_id, customer_id, order_id]) AS spelling FROM silver_orders)
    WHERE spelling IS NOT NULL GROUP BY 1, 2)
SELECT column_name, spelling, row_count, first(spelling) OVER commonest AS usual_spelling,
       first(row_count) OVER commonest AS usual_rows
FROM counted WINDOW commonest AS (PARTITION BY column_name, plain ORDER BY row_count DESC, spelling DESC)
QUALIFY spelling <> usual_spelling"""

HOUR_SETTLING = """
WITH waited AS (
    SELECT restaurant_id, date_trunc('hour', event_ts) AS hour, _ingested_at,
           unnest([0, 1, 6, 24, 48, 96]) AS wait_hours
    FROM silver_orders),
judged AS (SELECT *, _ingested_at > hour + to_hours(1 + wait_hours) AS pending FROM waited)
SELECT hour::DATE AS event_date, wait_hours, count(DISTINCT (restaurant_id, hour)) AS restaurant_hours,
       count(DISTINCT (restaurant_id, hour)) FILTER (pending) AS unsettled_hours, count(*) AS events,
       count(*) FILTER (pending) AS pending_events, pending_events / count(*) AS pending_share
FROM judged GROUP BY 1, 2"""
