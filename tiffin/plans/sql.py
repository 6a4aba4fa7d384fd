"""The layers of the lake stated in DuckDB SQL, as pieces that the other ``sql`` modules build on.

These statements are the tests' second opinion. They say each result in the plainest way, with no
regard for scale, and expect a UTC session. Each piece here is a list of common table expressions.
"""

LIFECYCLE_STATUSES = "['CREATED', 'ACCEPTED', 'PICKED_UP', 'DELIVERED', 'CANCELED']"
LATEST_INGESTED_FIRST = "_ingested_at DESC, kafka_ts DESC, topic DESC, kafka_partition DESC, kafka_offset DESC"
HAS_VALID_COORDINATES = (
    "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)"
)
JSON_BODY = "CASE WHEN json_valid(raw_value) THEN CASE WHEN json_type(raw_value) = 'OBJECT' THEN raw_value END END"
JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

# The kilometres between the positions of two rows named a and b.
HAVERSINE_KM = """
2 * 6371 * asin(least(1, sqrt(
    sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)))"""

# order_messages -> raw
RAW_MESSAGES_CTE = """
raw AS (
    SELECT decode(msg_key) AS kafka_key, decode(msg_value) AS raw_value, topic,
           msg_partition AS kafka_partition, msg_offset AS kafka_offset, msg_ts AS kafka_ts,
           msg_ts AS _ingested_at
    FROM order_messages)"""

# raw -> bronze
PARSED_BRONZE_CTE = f"""
bronze AS (
    SELECT kafka_key, body ->> 'order_id' AS order_id, body ->> 'customer_id' AS customer_id,
           body ->> 'restaurant_id' AS restaurant_id, body ->> 'driver_id' AS driver_id,
           body ->> 'status' AS status,
           CASE WHEN json_type(body, '$.order_value_usd') IN {JSON_NUMERIC_TYPES}
                THEN (body ->> 'order_value_usd')::DOUBLE END AS order_value_usd,
           CASE WHEN json_type(body, '$.eta_minutes') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> 'eta_minutes' AS INT) END AS eta_minutes,
           CASE WHEN json_type(body, '$.lat') IN {JSON_NUMERIC_TYPES} THEN (body ->> 'lat')::DOUBLE END AS lat,
           CASE WHEN json_type(body, '$.lng') IN {JSON_NUMERIC_TYPES} THEN (body ->> 'lng')::DOUBLE END AS lng,
           body ->> 'event_ts' AS event_ts, body ->> 'source' AS source,
           raw_value, topic, kafka_partition, kafka_offset, kafka_ts, _ingested_at
    FROM (SELECT *, {JSON_BODY} AS body FROM raw))"""

# bronze -> checked, valid, cleaned
CLEANED_CTE = rf"""
timed AS (
    SELECT *, CASE WHEN regexp_full_match(trim(event_ts), '\d{{4}}-\d\d-\d\d([T ]\d\d[\d:.+Z-]*)?')
                   THEN try_cast(trim(event_ts) AS TIMESTAMPTZ) END AS event_ts_parsed
    FROM bronze),
checked AS (
    SELECT *, coalesce(order_id IS NOT NULL AND customer_id IS NOT NULL AND order_value_usd >= 0
                       AND event_ts_parsed IS NOT NULL, false) AS is_valid
    FROM timed),
valid AS (
    SELECT * EXCLUDE (event_ts, event_ts_parsed, is_valid), event_ts_parsed AS event_ts
    FROM checked WHERE is_valid),
cleaned AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY {LATEST_INGESTED_FIRST}) = 1)"""

# bronze_orders -> checked, valid, cleaned
CLEANED_BRONZE_CTE = f"bronze AS (FROM bronze_orders), {CLEANED_CTE}"

# bronze_orders, silver_orders -> cleaned, merged
MERGED_CTE = f"""{CLEANED_BRONZE_CTE},
merged AS (
    FROM cleaned
    UNION ALL BY NAME
    SELECT s.* FROM silver_orders s
    ANTI JOIN cleaned c ON c.order_id = s.order_id AND c.status IS NOT DISTINCT FROM s.status)"""

STORED_SILVER_CTE = "silver AS (FROM silver_orders)"

# silver -> hourly
HOURLY_CTE = """
hourly AS (
    SELECT restaurant_id, date_trunc('hour', event_ts) AS window_start,
           date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
           count(*) AS order_count, avg(order_value_usd) AS avg_order_value,
           count(*) FILTER (status = 'CANCELED') AS canceled_count,
           canceled_count / order_count AS cancel_rate, avg(eta_minutes) AS avg_eta_minutes
    FROM silver GROUP BY 1, 2, 3)"""

# silver -> features
FEATURES_CTE = """
rates AS (
    SELECT order_id, restaurant_id,
           avg((eta_minutes <= 45)::INT) OVER (PARTITION BY restaurant_id ORDER BY event_ts, order_id
                                               ROWS BETWEEN 49 PRECEDING AND 1 PRECEDING) AS rate
    FROM silver WHERE status = 'DELIVERED'),
features AS (
    SELECT e.order_id, e.restaurant_id, e.driver_id, e.eta_minutes, e.event_ts,
           (SELECT count(*) FROM silver o
            WHERE o.driver_id = e.driver_id AND o.status IN ('ACCEPTED', 'PICKED_UP')) AS driver_active_orders,
           (SELECT count(*) FROM silver o
            WHERE o.restaurant_id = e.restaurant_id AND o.status IN ('CREATED', 'ACCEPTED')) AS restaurant_open_orders,
           coalesce(rate, 0.8) AS restaurant_on_time_rate_rolling, e.status
    FROM silver e LEFT JOIN rates USING (order_id, restaurant_id))"""

# silver -> hourly, features, facts (with status and window_start), order_facts (with window_start)
FACTS_CTE = f"""{HOURLY_CTE}, {FEATURES_CTE},
facts AS (
    SELECT f.* EXCLUDE (event_ts, status), cancel_rate AS restaurant_recent_cancel_rate,
           avg_eta_minutes AS restaurant_recent_avg_eta, event_ts, status, window_start
    FROM features f
    LEFT JOIN hourly h ON h.restaurant_id = f.restaurant_id AND event_ts BETWEEN window_start AND window_end),
order_facts AS (
    SELECT * EXCLUDE (status) FROM facts WHERE event_ts > '1900-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY event_ts DESC, status DESC NULLS LAST, window_start DESC) = 1)"""

# hourly -> daily
DAILY_CTE = """
daily AS (
    SELECT restaurant_id, date_trunc('day', window_start) AS order_date,
           sum(order_count)::BIGINT AS total_orders, sum(canceled_count)::BIGINT AS total_canceled,
           round((total_canceled / total_orders)::DECIMAL(30, 9), 4)::DOUBLE AS cancel_rate,
           round(avg(avg_order_value)::DECIMAL(30, 9), 2)::DOUBLE AS avg_order_value,
           round(avg(avg_eta_minutes)::DECIMAL(30, 9), 1)::DOUBLE AS avg_eta_minutes
    FROM hourly GROUP BY 1, 2)"""

# silver -> gate, a row of measurements
GATE_METRICS_CTE = """
gate AS (
    SELECT count(*) AS silver_rows,
           count(*) - count(order_id) AS null_orders,
           count(*) - count(customer_id) AS null_customers,
           count(*) - count(DISTINCT order_id) AS surplus_orders,
           count(*) - count(DISTINCT (order_id, status)) AS surplus_steps,
           count(*) FILTER (order_value_usd NOT BETWEEN 0 AND 10000) AS out_of_range,
           floor(epoch(max(event_ts))) AS newest_second,
           (floor(epoch(max(_ingested_at))) - newest_second) / 60 AS lag
    FROM silver)"""

# silver_orders -> deliveries
DELIVERIES_CTE = """
deliveries AS (
    SELECT c.order_id, c.restaurant_id, c.eta_minutes AS quote, d.driver_id, c.event_ts AS created_ts,
           d.event_ts AS delivered_ts, (epoch_us(d.event_ts) - epoch_us(c.event_ts)) / 6e7 AS minutes
    FROM silver_orders c JOIN silver_orders d USING (order_id)
    WHERE c.status = 'CREATED' AND d.status = 'DELIVERED' AND d.event_ts > c.event_ts)"""

# silver_orders -> steps, the events with a known status
STEPS_CTE = f"""
steps AS (
    SELECT *, list_position({LIFECYCLE_STATUSES}, status) AS step FROM silver_orders WHERE status IN {LIFECYCLE_STATUSES})"""

# silver_orders -> current_rates
CURRENT_ON_TIME_RATES_CTE = """
current_rates AS (
    SELECT restaurant_id, avg((eta_minutes <= 45)::INT) AS rate
    FROM (FROM silver_orders WHERE status = 'DELIVERED'
          QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY event_ts DESC, order_id DESC) <= 49)
    GROUP BY 1)"""
