"""DuckDB SQL reference queries that define the expected report results in tests."""

from tiffin.plans.sql import (
    DELIVERIES_CTE,
    HAVERSINE_KM,
    STEPS_CTE,
    HAS_VALID_COORDINATES,
)

ORDER_SNAPSHOT = f"""
WITH {STEPS_CTE}
SELECT order_id,
       last(restaurant_id ORDER BY event_ts, step) FILTER (restaurant_id IS NOT NULL) AS restaurant_id,
       last(driver_id ORDER BY event_ts, step) FILTER (driver_id IS NOT NULL) AS driver_id,
       last(status ORDER BY event_ts, step) AS current_status,
       last(order_value_usd ORDER BY event_ts, step) AS order_value_usd,
       max(event_ts) FILTER (step = 1) AS created_ts, max(event_ts) FILTER (step = 2) AS accepted_ts,
       max(event_ts) FILTER (step = 3) AS picked_up_ts, max(event_ts) FILTER (step = 4) AS delivered_ts,
       max(event_ts) FILTER (step = 5) AS canceled_ts,
       (epoch_us(accepted_ts) - epoch_us(created_ts)) / 6e7 AS accept_minutes,
       (epoch_us(picked_up_ts) - epoch_us(accepted_ts)) / 6e7 AS pickup_minutes,
       (epoch_us(delivered_ts) - epoch_us(picked_up_ts)) / 6e7 AS ride_minutes
FROM steps GROUP BY 1"""

STATUS_INTERVALS = f"""
WITH {STEPS_CTE}
SELECT order_id, row_number() OVER timeline::INT AS version_no, status, restaurant_id, driver_id,
       event_ts AS valid_from, lead(event_ts) OVER timeline AS valid_to, lead(status) OVER timeline AS next_status,
       valid_to IS NULL AS is_current
FROM steps WINDOW timeline AS (PARTITION BY order_id ORDER BY event_ts, step)"""

DAILY_FUNNEL = f"""
WITH {STEPS_CTE},
reached AS (SELECT order_id, max(step) FILTER (step < 5) AS furthest, max(step) = 5 AS canceled FROM steps GROUP BY 1)
SELECT restaurant_id, event_ts::DATE AS order_date, count(*) AS created_orders,
       count(*) FILTER (furthest >= 2) AS accepted_orders, count(*) FILTER (furthest >= 3) AS picked_up_orders,
       count(*) FILTER (furthest = 4) AS delivered_orders,
       count(*) FILTER (canceled AND furthest = 1) AS canceled_unaccepted,
       count(*) FILTER (canceled AND furthest IN (2, 3)) AS canceled_underway,
       count(*) FILTER (NOT canceled AND furthest < 4) AS open_orders,
       delivered_orders / created_orders AS delivery_rate
FROM steps JOIN reached USING (order_id) WHERE step = 1 GROUP BY 1, 2"""

ORDER_TOTALS = """
WITH firsts AS (
    SELECT *, event_ts::DATE AS order_date, bool_or(status = 'CANCELED') OVER (PARTITION BY order_id) AS canceled
    FROM silver_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, status NULLS FIRST) = 1)
SELECT ['restaurant_day', 'restaurant', 'day', 'total'][grouping(restaurant_id, order_date) + 1] AS grain,
       restaurant_id, order_date, count(*) AS order_count, count(*) FILTER (canceled) AS canceled_count,
       canceled_count / order_count AS cancel_rate, count(DISTINCT customer_id) AS customer_count,
       avg(order_value_usd) AS avg_order_value, avg(eta_minutes) AS avg_eta_minutes
FROM firsts GROUP BY CUBE (restaurant_id, order_date) HAVING count(*) > 0"""

# All durations by restaurant and stage, used to validate approximate percentiles.
STAGE_DURATIONS = f"""
WITH {STEPS_CTE},
stages(stage, opens, closes) AS (VALUES ('accept', 1, 2), ('pickup', 2, 3), ('ride', 3, 4), ('total', 1, 4))
SELECT a.restaurant_id, stage, list_sort(list((epoch_us(b.event_ts) - epoch_us(a.event_ts)) / 6e7)) AS ascending
FROM steps a JOIN steps b USING (order_id) JOIN stages ON a.step = opens AND b.step = closes
WHERE b.event_ts >= a.event_ts GROUP BY ALL"""

QUOTE_ACCURACY = f"""
WITH {DELIVERIES_CTE}
SELECT restaurant_id, count(*) AS deliveries, avg(minutes - quote) AS bias_minutes,
       avg(abs(minutes - quote)) AS mae_minutes, median(minutes) AS median_minutes,
       avg((quote <= 45)::INT) AS quoted_on_time_rate, avg((minutes <= 45)::INT) AS actual_on_time_rate,
       avg((minutes <= quote)::INT) AS kept_quote_rate
FROM deliveries WHERE quote IS NOT NULL GROUP BY 1"""

QUOTE_REVISIONS = f"""
WITH {DELIVERIES_CTE}
SELECT d.restaurant_id, status, count(*) AS deliveries, avg(eta_minutes::BIGINT - quote) AS revision_minutes,
       avg(minutes - eta_minutes) AS bias_minutes, avg(abs(minutes - eta_minutes)) AS mae_minutes
FROM deliveries d JOIN silver_orders USING (order_id)
WHERE status IN ('CREATED', 'ACCEPTED', 'PICKED_UP') AND eta_minutes IS NOT NULL GROUP BY 1, 2"""

ROLLING_METRICS = """
SELECT restaurant_id, hour + to_hours(ahead) AS window_end, count(*) AS order_count,
       count(*) FILTER (status = 'CANCELED') AS canceled_count, canceled_count / order_count AS cancel_rate,
       avg(order_value_usd) AS avg_order_value, count(DISTINCT hour) AS active_hours
FROM (SELECT *, date_trunc('hour', event_ts) AS hour, unnest(range(1, 25)) AS ahead FROM silver_orders)
GROUP BY 1, 2"""

DAILY_LEADERS = """
WITH ranks AS (
    SELECT event_ts::DATE AS order_date, restaurant_id, count(*) AS total_orders,
           count(*) FILTER (status = 'CANCELED') AS total_canceled,
           row_number() OVER (PARTITION BY order_date
                              ORDER BY total_orders DESC, total_canceled, restaurant_id)::INT AS day_rank,
           total_orders / sum(total_orders) OVER (PARTITION BY order_date) AS day_share
    FROM silver_orders WHERE restaurant_id IS NOT NULL GROUP BY 1, 2)
SELECT r.order_date, r.day_rank, r.restaurant_id, r.total_orders, r.total_canceled, r.day_share,
       p.day_rank AS previous_rank
FROM ranks r LEFT JOIN ranks p ON p.restaurant_id = r.restaurant_id AND p.order_date = r.order_date - 1
WHERE r.day_rank <= 10"""

DRIVER_UTILIZATION = """
WITH spans AS (
    SELECT a.driver_id, epoch_us(a.event_ts) AS began, epoch_us(min(e.event_ts)) AS ended
    FROM silver_orders a JOIN silver_orders e USING (order_id)
    WHERE a.status = 'ACCEPTED' AND a.driver_id IS NOT NULL AND e.status IN ('DELIVERED', 'CANCELED')
    GROUP BY order_id, a.driver_id, a.event_ts HAVING ended > began),
parts AS (
    SELECT driver_id, day, greatest(began, day * 86400000000) AS opens, least(ended, (day + 1) * 86400000000) AS closes
    FROM (SELECT *, unnest(generate_series(began // 86400000000, (ended - 1) // 86400000000)) AS day FROM spans)),
pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY driver_id, day ORDER BY cut) - cut AS length
    FROM (SELECT DISTINCT driver_id, day, unnest([opens, closes]) AS cut FROM parts)),
loads AS (
    SELECT driver_id, day, cut, length, count(*) AS running, count(*) FILTER (opens = cut) AS started
    FROM pieces JOIN parts USING (driver_id, day) WHERE opens <= cut AND cut < closes GROUP BY ALL)
SELECT driver_id, DATE '1970-01-01' + day::INT AS work_date, sum(started)::BIGINT AS assignments,
       sum(length) / 6e7 AS busy_minutes, sum(if(running > 1, length, 0)) / 6e7 AS stacked_minutes,
       max(running) AS peak_orders
FROM loads GROUP BY 1, 2"""

MARKETS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT 'restaurant:' || restaurant_id AS a, 'driver:' || driver_id AS b FROM silver_orders),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reaches(member, other) AS (
    SELECT a, a FROM both_ways WHERE a IS NOT NULL
    UNION
    SELECT member, b FROM reaches JOIN both_ways ON a = other WHERE b IS NOT NULL)
SELECT split_part(member, ':', 1) AS member_type, member[len(member_type) + 2:] AS member_id, min(other) AS market_id,
       count(*) FILTER (other LIKE 'restaurant:%') AS market_restaurants,
       count(*) FILTER (other LIKE 'driver:%') AS market_drivers
FROM reaches GROUP BY member"""

WEEKLY_RETENTION = """
WITH placed AS (SELECT *, date_trunc('week', event_ts)::DATE AS week FROM silver_orders WHERE status = 'CREATED'),
firsts AS (
    SELECT customer_id, week AS cohort_week,
           order_id IN (SELECT order_id FROM silver_orders WHERE status = 'CANCELED') AS first_canceled
    FROM placed QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts, order_id) = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_week, first_canceled) AS cohort_size FROM firsts)
SELECT cohort_week, first_canceled, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
       active_customers / cohort_size AS retention_rate
FROM placed JOIN sized USING (customer_id) GROUP BY 1, 2, 3, 4"""

# Exact counts, used to validate the approximate distinct counts.
EXACT_ACTIVE_CUSTOMERS = """
WITH days AS (SELECT DISTINCT restaurant_id, event_ts::DATE AS order_date FROM silver_orders)
SELECT d.restaurant_id, order_date, count(*) FILTER (event_ts::DATE = order_date) AS row_count,
       count(DISTINCT customer_id) FILTER (event_ts::DATE = order_date) AS day_customers,
       count(DISTINCT customer_id) AS week_customers
FROM days d JOIN silver_orders s
  ON s.restaurant_id IS NOT DISTINCT FROM d.restaurant_id AND event_ts::DATE BETWEEN order_date - 6 AND order_date
GROUP BY 1, 2"""

RIDE_TIMES = f"""
WITH located AS (FROM silver_orders WHERE {HAS_VALID_COORDINATES}),
trips AS (
    SELECT {HAVERSINE_KM} AS km, hour(a.event_ts)::INT AS hour_of_day,
           (epoch_us(b.event_ts) - epoch_us(a.event_ts)) / 6e7 AS minutes
    FROM located a JOIN located b USING (order_id)
    WHERE a.status = 'PICKED_UP' AND b.status = 'DELIVERED' AND b.event_ts > a.event_ts)
SELECT floor(km)::INT AS distance_km, hour_of_day, count(*) AS rides, avg(minutes) AS avg_minutes,
       list_sort(list(minutes))[ceil(0.9 * rides)::BIGINT] AS p90_minutes, sum(km) / sum(minutes) * 60 AS speed_kmh
FROM trips GROUP BY 1, 2"""

HOTSPOTS = f"""
WITH RECURSIVE busy AS (
    SELECT floor(lat * 100)::INT AS y, floor(lng * 100)::INT AS x, count(*) AS n
    FROM silver_orders WHERE status = 'CREATED' AND {HAS_VALID_COORDINATES} GROUP BY 1, 2 HAVING n >= 3),
reaches(cell_y, cell_x, cell_orders, y, x, n) AS (
    SELECT y, x, n, y, x, n FROM busy
    UNION
    SELECT cell_y, cell_x, cell_orders, b.y, b.x, b.n
    FROM reaches r JOIN busy b ON b.y BETWEEN r.y - 1 AND r.y + 1 AND b.x BETWEEN r.x - 1 AND r.x + 1)
SELECT cell_y, cell_x, cell_orders, min(y) AS hotspot_y, first(x ORDER BY y, x) AS hotspot_x,
       count(*) AS hotspot_cells, sum(n)::BIGINT AS hotspot_orders
FROM reaches GROUP BY ALL"""
