"""DuckDB reference SQL for the feature queries, used to compute expected results in tests."""

from tiffin.plans.sql import (
    CURRENT_ON_TIME_RATES_CTE,
    FACTS_CTE,
    FEATURES_CTE,
    HOURLY_CTE,
    HAVERSINE_KM,
    STEPS_CTE,
    STORED_SILVER_CTE,
    HAS_VALID_COORDINATES,
)

LOAD_AT_EVENT = f"""
WITH {STEPS_CTE},
states AS (
    SELECT *, lead(event_ts, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY event_ts, step) AS until FROM steps)
SELECT order_id, status, restaurant_id, driver_id, event_ts,
       (SELECT count(*) FROM states s WHERE s.driver_id = e.driver_id AND s.step IN (2, 3)
          AND s.event_ts < e.event_ts AND e.event_ts <= s.until) AS driver_active_orders,
       (SELECT count(*) FROM states s WHERE s.restaurant_id = e.restaurant_id AND s.step IN (1, 2)
          AND s.event_ts < e.event_ts AND e.event_ts <= s.until) AS restaurant_open_orders
FROM silver_orders e"""

ON_TIME_RATE_AT_EVENT = """
WITH history AS (
    SELECT e.order_id, e.status, e.restaurant_id, e.event_ts, d.event_ts AS delivery_ts, d.eta_minutes
    FROM silver_orders e
    LEFT JOIN (FROM silver_orders WHERE status = 'DELIVERED') d
      ON d.restaurant_id = e.restaurant_id AND d.event_ts < e.event_ts
    QUALIFY row_number() OVER (PARTITION BY e.order_id, e.status ORDER BY d.event_ts DESC, d.order_id DESC) <= 49)
SELECT order_id, status, restaurant_id, event_ts, count(delivery_ts) AS history_rows,
       max(delivery_ts) AS last_delivery_ts,
       coalesce(avg((eta_minutes <= 45)::INT), 0.8) AS restaurant_on_time_rate_rolling
FROM history GROUP BY ALL"""

CLOSED_HOUR_AT_EVENT = f"""
WITH {STORED_SILVER_CTE}, {HOURLY_CTE}
SELECT order_id, status, e.restaurant_id, event_ts, window_end, cancel_rate AS restaurant_recent_cancel_rate,
       avg_eta_minutes AS restaurant_recent_avg_eta
FROM silver e ASOF LEFT JOIN hourly h ON h.restaurant_id = e.restaurant_id AND e.event_ts >= h.window_end"""

FACTS_AT_EVENT = f"""
SELECT s.order_id, s.restaurant_id, s.driver_id, s.eta_minutes, driver_active_orders, restaurant_open_orders,
       restaurant_on_time_rate_rolling, restaurant_recent_cancel_rate, restaurant_recent_avg_eta, s.event_ts, s.status
FROM silver_orders s
JOIN ({LOAD_AT_EVENT}) l ON l.order_id = s.order_id AND l.status IS NOT DISTINCT FROM s.status
JOIN ({ON_TIME_RATE_AT_EVENT}) r ON r.order_id = s.order_id AND r.status IS NOT DISTINCT FROM s.status
JOIN ({CLOSED_HOUR_AT_EVENT}) h ON h.order_id = s.order_id AND h.status IS NOT DISTINCT FROM s.status"""

FEATURE_LEAKAGE = f"""
WITH {STORED_SILVER_CTE}, {FACTS_CTE},
compared AS (
    SELECT unnest(['driver_active_orders', 'restaurant_open_orders', 'restaurant_on_time_rate_rolling',
                   'restaurant_recent_cancel_rate', 'restaurant_recent_avg_eta']) AS feature_name,
           unnest([m.driver_active_orders, m.restaurant_open_orders, m.restaurant_on_time_rate_rolling,
                   m.restaurant_recent_cancel_rate, m.restaurant_recent_avg_eta]::DOUBLE[]) AS in_mart,
           unnest([k.driver_active_orders, k.restaurant_open_orders, k.restaurant_on_time_rate_rolling,
                   k.restaurant_recent_cancel_rate, k.restaurant_recent_avg_eta]::DOUBLE[]) AS at_event
    FROM facts m JOIN ({FACTS_AT_EVENT}) k ON k.order_id = m.order_id AND k.status IS NOT DISTINCT FROM m.status
    WHERE window_start IS NULL OR m.event_ts < window_start + INTERVAL 1 HOUR)
SELECT feature_name, count(*) AS row_count,
       count(*) FILTER (abs(in_mart - at_event) > 1e-9 OR (in_mart IS NULL) <> (at_event IS NULL)) AS differing_rows,
       avg(abs(in_mart - at_event)) AS mean_gap, max(abs(in_mart - at_event)) AS max_gap
FROM compared GROUP BY 1"""

CURRENT_RESTAURANT_FEATURES = f"""
WITH {STORED_SILVER_CTE}, {HOURLY_CTE}, {STEPS_CTE}, {CURRENT_ON_TIME_RATES_CTE},
current_rows AS (FROM steps QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, step DESC) = 1),
latest AS (
    SELECT restaurant_id, max(event_ts) AS last_event_ts, date_trunc('hour', last_event_ts) AS window_start
    FROM silver GROUP BY 1)
SELECT restaurant_id, last_event_ts,
       (SELECT count(*) FROM current_rows c WHERE c.restaurant_id = l.restaurant_id AND step <= 2) AS open_orders,
       coalesce(rate, 0.8) AS on_time_rate, cancel_rate AS recent_cancel_rate, avg_eta_minutes AS recent_avg_eta
FROM latest l JOIN hourly USING (restaurant_id, window_start) LEFT JOIN current_rates USING (restaurant_id)"""

DRIVERS_NEAR_ORDERS = f"""
WITH located AS (SELECT *, epoch_us(event_ts) AS tick FROM silver_orders WHERE {HAS_VALID_COORDINATES}),
near AS (
    SELECT a.order_id, b.driver_id AS seen, {HAVERSINE_KM} AS km
    FROM located a JOIN located b ON b.tick < a.tick AND b.tick >= a.tick - 600000000
    WHERE a.status = 'CREATED' AND b.status IN ('ACCEPTED', 'PICKED_UP', 'DELIVERED') AND seen IS NOT NULL AND km <= 2)
SELECT order_id, event_ts, if(bool_or({HAS_VALID_COORDINATES}), count(DISTINCT seen), NULL) AS nearby_drivers,
       min(km) AS nearest_km
FROM silver_orders LEFT JOIN near USING (order_id) WHERE status = 'CREATED' GROUP BY 1, 2"""

FEATURE_STABILITY = f"""
WITH {STORED_SILVER_CTE}, {FEATURES_CTE},
observed AS (
    SELECT if(event_ts < '2026-03-09', DATE '0001-01-01', event_ts::DATE) AS event_date,
           unnest(['eta_minutes', 'driver_active_orders', 'restaurant_open_orders',
                   'restaurant_on_time_rate_rolling']) AS feature_name,
           unnest([eta_minutes, driver_active_orders, restaurant_open_orders,
                   restaurant_on_time_rate_rolling]::DOUBLE[]) AS value
    FROM features),
baseline AS (
    SELECT feature_name, list(value ORDER BY value) AS ascending FROM observed
    WHERE year(event_date) = 1 AND value IS NOT NULL GROUP BY 1),
deciles AS (
    SELECT feature_name, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM baseline),
binned AS (
    SELECT feature_name, event_date, if(value IS NULL, 10, len([cut FOR cut IN cuts IF cut < value])) AS own_bin,
           unnest(range(11)) AS bin
    FROM observed JOIN deciles USING (feature_name)),
shares AS (
    SELECT feature_name, event_date, bin, count(*) AS m, (count(*) FILTER (own_bin = bin) + 0.5) / (m + 5.5) AS share
    FROM binned GROUP BY 1, 2, 3)
SELECT feature_name, d.event_date, d.m AS row_count, sum((d.share - b.share) * ln(d.share / b.share)) AS psi
FROM shares d JOIN shares b USING (feature_name, bin)
WHERE year(b.event_date) = 1 AND year(d.event_date) > 1 GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""
WITH {STORED_SILVER_CTE}, {FACTS_CTE},
observed AS (
    SELECT row_no, unnest(range(6)) AS place,
           unnest(['eta_minutes', 'driver_active_orders', 'restaurant_open_orders', 'restaurant_on_time_rate_rolling',
                   'restaurant_recent_cancel_rate', 'restaurant_recent_avg_eta']) AS name,
           unnest([eta_minutes, driver_active_orders, restaurant_open_orders, restaurant_on_time_rate_rolling,
                   restaurant_recent_cancel_rate, restaurant_recent_avg_eta]::DOUBLE[]) AS value
    -- A row of nulls counts for nothing, and names the pairs even if the mart is empty.
    FROM (SELECT *, row_number() OVER () AS row_no FROM facts UNION ALL BY NAME SELECT 0 AS row_no))
SELECT a.name AS feature_a, b.name AS feature_b, count(a.value + b.value) AS pair_rows,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM observed a JOIN observed b USING (row_no) WHERE a.place < b.place GROUP BY 1, 2"""
