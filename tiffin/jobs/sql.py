"""DuckDB reference queries that give the expected results of the batch jobs in tests."""

from tiffin.plans.sql import (
    CLEANED_CTE,
    CLEANED_BRONZE_CTE,
    DAILY_CTE,
    FACTS_CTE,
    FEATURES_CTE,
    GATE_METRICS_CTE,
    HOURLY_CTE,
    JSON_BODY,
    JSON_NUMERIC_TYPES,
    LATEST_INGESTED_FIRST,
    MERGED_CTE,
    PARSED_BRONZE_CTE,
    STORED_SILVER_CTE,
)

HOURLY_METRICS = f"WITH {STORED_SILVER_CTE}, {HOURLY_CTE} FROM hourly"

ETA_FEATURES = (
    f"WITH {STORED_SILVER_CTE}, {FEATURES_CTE} SELECT * EXCLUDE (status) FROM features"
)

FULL_FEATURE_MART = f"WITH {STORED_SILVER_CTE}, {FACTS_CTE} SELECT * EXCLUDE (status, window_start) FROM facts"

DAILY_MART = f"WITH {STORED_SILVER_CTE}, {HOURLY_CTE}, {DAILY_CTE} FROM daily"

STAGED_FEATURES = f"SELECT * EXCLUDE (event_ts), event_ts FROM ({ETA_FEATURES}) WHERE order_id IS NOT NULL"

STAGED_METRICS = f"{HOURLY_METRICS} WHERE order_count > 0"

HALF_OPEN_FEATURE_MART = f"{FULL_FEATURE_MART} WHERE window_start IS NULL OR event_ts < window_start + INTERVAL 1 HOUR"

RESTATED_DAYS = f"""
WITH {MERGED_CTE},
b AS (WITH {STORED_SILVER_CTE}, {HOURLY_CTE}, {DAILY_CTE} FROM daily),
n AS (WITH silver AS (FROM merged), {HOURLY_CTE}, {DAILY_CTE} FROM daily)
SELECT b.restaurant_id, b.order_date, if(n.order_date IS NULL, 'withdrawn', 'revised') AS change,
       b.total_orders AS total_orders_before, n.total_orders AS total_orders_now,
       b.total_canceled AS total_canceled_before, n.total_canceled AS total_canceled_now,
       b.cancel_rate AS cancel_rate_before, n.cancel_rate AS cancel_rate_now,
       b.avg_order_value AS avg_order_value_before, n.avg_order_value AS avg_order_value_now,
       b.avg_eta_minutes AS avg_eta_minutes_before, n.avg_eta_minutes AS avg_eta_minutes_now
FROM (FROM b EXCEPT FROM n) b
LEFT JOIN n ON n.restaurant_id IS NOT DISTINCT FROM b.restaurant_id AND n.order_date = b.order_date"""

PARTLY_REFRESHED_METRICS = f"""
WITH {MERGED_CTE}, silver AS (FROM merged), {HOURLY_CTE},
moved AS (
    SELECT restaurant_id, event_ts FROM cleaned
    UNION ALL
    SELECT s.restaurant_id, s.event_ts FROM silver_orders s
    SEMI JOIN cleaned c ON c.order_id = s.order_id AND c.status IS NOT DISTINCT FROM s.status)
SELECT *, EXISTS (FROM moved m WHERE m.restaurant_id IS NOT DISTINCT FROM h.restaurant_id
                                 AND date_trunc('hour', m.event_ts) = h.window_start) AS touched
FROM hourly h"""


def _build_two_mart_runs_sql(look_back_hours: int) -> str:
    return f"""
first_run AS (
    WITH silver AS (FROM silver_orders WHERE _ingested_at < '2026-03-20 19:00:00'), {FACTS_CTE} FROM order_facts),
fresh AS (WITH {STORED_SILVER_CTE}, {FACTS_CTE} FROM order_facts),
second_run AS (
    FROM fresh
    WHERE event_ts > (SELECT coalesce(max(event_ts) - INTERVAL {look_back_hours} HOUR, '1900-01-01') FROM first_run)),
mart AS (
    SELECT *, 2 AS run FROM second_run
    UNION ALL
    SELECT *, 1 FROM first_run ANTI JOIN second_run USING (order_id))"""


INCREMENTAL_FEATURE_MART = (
    f"WITH {_build_two_mart_runs_sql(0)} SELECT * EXCLUDE (window_start, run) FROM mart"
)

FEATURE_MART_WITH_LOOKBACK = f"WITH {_build_two_mart_runs_sql(48)} SELECT * EXCLUDE (window_start, run) FROM mart"

FEATURE_MART_WITH_NEW_COLUMN = f"""
WITH {_build_two_mart_runs_sql(0)},
delivered AS (
    SELECT restaurant_id, date_trunc('hour', event_ts) AS window_start, 2 AS run,
           count(*) FILTER (status = 'DELIVERED') AS restaurant_recent_delivered
    FROM silver_orders GROUP BY 1, 2)
SELECT * EXCLUDE (window_start, run) FROM mart LEFT JOIN delivered USING (restaurant_id, window_start, run)"""

FEATURE_MART_DRIFT = f"""
WITH {_build_two_mart_runs_sql(0)}
SELECT f.order_id,
       CASE WHEN m.order_id IS NULL THEN 'missing'
            WHEN m.event_ts <> f.event_ts THEN 'older_event'
            WHEN m.restaurant_id IS DISTINCT FROM f.restaurant_id OR m.driver_id IS DISTINCT FROM f.driver_id
              OR m.eta_minutes IS DISTINCT FROM f.eta_minutes
              OR m.driver_active_orders <> f.driver_active_orders
              OR m.restaurant_open_orders <> f.restaurant_open_orders
              OR abs(m.restaurant_on_time_rate_rolling - f.restaurant_on_time_rate_rolling) > 1e-9
              OR abs(m.restaurant_recent_cancel_rate - f.restaurant_recent_cancel_rate) > 1e-9
              OR abs(m.restaurant_recent_avg_eta - f.restaurant_recent_avg_eta) > 1e-9
              OR (m.restaurant_recent_avg_eta IS NULL) <> (f.restaurant_recent_avg_eta IS NULL)
            THEN 'stale_values' END AS finding,
       m.event_ts AS stored_event_ts, f.event_ts AS fresh_event_ts
FROM fresh f LEFT JOIN mart m ON m.order_id = f.order_id
WHERE finding IS NOT NULL"""

_FAILED_GATE_CHECKS = """
list_filter([
    if(null_orders > 0, 'not_null:order_id', NULL), if(null_customers > 0, 'not_null:customer_id', NULL),
    if(surplus_steps > 0, 'unique:order_id+status', NULL), if(out_of_range > 0, 'between:order_value_usd', NULL),
    if(lag <= 60, NULL, 'freshness:event_ts')], lambda name: name IS NOT NULL)"""

REFRESH_STEPS = f"""
WITH {STORED_SILVER_CTE}, {FACTS_CTE}, {DAILY_CTE}, {GATE_METRICS_CTE},
amounts(step_no, step_name, found) AS (
    SELECT 1, 'quality_gate', len({_FAILED_GATE_CHECKS}) FROM gate
    UNION ALL SELECT 2, 'restaurant_ops_metrics', count(*) FROM hourly
    UNION ALL SELECT 3, 'eta_model_features', count(*) FROM features
    UNION ALL SELECT 4, 'fct_eta_features', count(*) FROM order_facts
    UNION ALL SELECT 5, 'dim_restaurant_daily_performance', count(*) FROM daily
    UNION ALL SELECT 6, 'mart_tests', EXISTS (FROM order_facts WHERE eta_minutes IS NULL)::INT
                                      + EXISTS (FROM daily WHERE restaurant_id IS NULL)::INT)
SELECT step_no, step_name,
       CASE WHEN step_no > 1 AND (SELECT found FROM amounts WHERE step_no = 1) > 0 THEN 'skipped'
            WHEN step_no IN (1, 6) AND found > 0 THEN 'failed' ELSE 'ok' END AS outcome,
       if(step_no > 1 AND (SELECT found FROM amounts WHERE step_no = 1) > 0, NULL, found) AS amount
FROM amounts"""

_GATED_RUN = f"""{HOURLY_CTE}, {GATE_METRICS_CTE}
    SELECT silver_rows, {_FAILED_GATE_CHECKS} AS failed, (SELECT count(*) FROM hourly) AS hours FROM gate"""

GOLD_AFTER_EACH_GATED_RUN = f"""
WITH {MERGED_CTE},
runs AS (
    SELECT 1 AS run_no, * FROM (WITH {STORED_SILVER_CTE}, {_GATED_RUN})
    UNION ALL
    SELECT 2, * FROM (WITH silver AS (FROM merged), {_GATED_RUN}))
SELECT run_no, silver_rows, failed = [] AS passed, coalesce(array_to_string(failed, ','), '') AS failed_checks,
       coalesce(last(if(failed = [], hours, NULL) IGNORE NULLS) OVER (ORDER BY run_no), 0) AS metric_rows,
       coalesce(last(if(failed = [], silver_rows, NULL) IGNORE NULLS) OVER (ORDER BY run_no), 0) AS feature_rows
FROM runs"""

MERGED_SILVER = f"WITH {MERGED_CTE} FROM merged"

SILVER_WITH_NEWEST_EVENTS = f"""
WITH {CLEANED_BRONZE_CTE}
SELECT * EXCLUDE (was_stored)
FROM (SELECT *, true AS was_stored FROM silver_orders UNION ALL BY NAME SELECT *, false AS was_stored FROM valid)
QUALIFY row_number() OVER (
    PARTITION BY order_id, status ORDER BY event_ts DESC, {LATEST_INGESTED_FIRST}, was_stored DESC) = 1"""

SILVER_CHANGES = f"""
WITH {CLEANED_BRONZE_CTE}
SELECT n.order_id, n.status, if(o.order_id IS NULL, 'insert', 'update') AS change_type,
       CASE WHEN o.order_id IS NOT NULL THEN concat_ws(',',
           if(n.customer_id IS DISTINCT FROM o.customer_id, 'customer_id', NULL),
           if(n.restaurant_id IS DISTINCT FROM o.restaurant_id, 'restaurant_id', NULL),
           if(n.driver_id IS DISTINCT FROM o.driver_id, 'driver_id', NULL),
           if(n.order_value_usd IS DISTINCT FROM o.order_value_usd, 'order_value_usd', NULL),
           if(n.eta_minutes IS DISTINCT FROM o.eta_minutes, 'eta_minutes', NULL),
           if(n.lat IS DISTINCT FROM o.lat, 'lat', NULL),
           if(n.lng IS DISTINCT FROM o.lng, 'lng', NULL),
           if(n.event_ts IS DISTINCT FROM o.event_ts, 'event_ts', NULL),
           if(n.source IS DISTINCT FROM o.source, 'source', NULL)) END AS changed_columns,
       o.order_value_usd AS old_value, n.order_value_usd AS new_value,
       o.event_ts AS old_event_ts, n.event_ts AS new_event_ts
FROM cleaned n LEFT JOIN silver_orders o ON o.order_id = n.order_id AND o.status IS NOT DISTINCT FROM n.status
WHERE changed_columns IS DISTINCT FROM ''"""

SILVER_AS_OF = f"""
WITH {CLEANED_BRONZE_CTE},
instants AS (SELECT unnest(['2026-03-25 19:00', '2026-03-28 19:00', '2026-03-31 19:00']::TIMESTAMPTZ[]) AS as_of)
SELECT as_of, order_id, status, customer_id, restaurant_id, driver_id, order_value_usd, eta_minutes, event_ts,
       _ingested_at
FROM valid JOIN instants ON _ingested_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, order_id, status ORDER BY {LATEST_INGESTED_FIRST}) = 1"""

REBUILT_SILVER = (
    f"WITH raw AS (FROM bronze_orders), {PARSED_BRONZE_CTE}, {CLEANED_CTE} FROM cleaned"
)

RECOVERED_ROWS = f"""
WITH {CLEANED_BRONZE_CTE},
siblings AS (
    SELECT order_id, if(count(DISTINCT customer_id) = 1, min(customer_id), NULL) AS only_customer,
           if(count(DISTINCT order_value_usd) = 1, min(order_value_usd), NULL) AS only_value
    FROM valid GROUP BY 1),
repaired AS (
    SELECT topic, kafka_partition, kafka_offset, _ingested_at, order_id, status,
           coalesce(r.customer_id, only_customer) AS customer_id,
           coalesce(r.order_value_usd, only_value) AS order_value_usd,
           if(regexp_full_match(r.event_ts, '[0-9]{{13}}'),
              epoch_ms(try_cast(r.event_ts AS BIGINT))::TIMESTAMPTZ, event_ts_parsed) AS event_ts,
           concat_ws(',', if(event_ts_parsed IS NULL, 'epoch_time', NULL),
                     if(r.customer_id IS NULL, 'sibling_customer', NULL),
                     if(r.order_value_usd IS NULL, 'sibling_value', NULL)) AS repairs
    FROM (SELECT DISTINCT * FROM checked WHERE NOT is_valid) r LEFT JOIN siblings USING (order_id))
FROM repaired
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_value_usd >= 0 AND event_ts IS NOT NULL"""

WIDENED_BRONZE = f"""
SELECT topic, kafka_partition, kafka_offset, _ingested_at, order_id, status,
       CASE WHEN json_type(body, '$.tip_usd') IN {JSON_NUMERIC_TYPES} THEN (body ->> 'tip_usd')::DOUBLE END AS tip_usd,
       CASE WHEN json_type(body, '$.note') = 'VARCHAR' THEN body ->> 'note' END AS note,
       CASE WHEN json_type(body, '$.device.build') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.device.build' AS INT) END AS device_build
FROM (SELECT *, {JSON_BODY} AS body FROM bronze_orders)"""

# Only the compaction statistics that are independent of file layout.
BRONZE_BY_DAY = """
SELECT _ingested_at::DATE AS ingest_date, count(*) AS row_count,
       count(DISTINCT (topic, kafka_partition, kafka_offset)) AS distinct_messages,
       coalesce(sum(strlen(raw_value)), 0)::BIGINT AS raw_bytes,
       min(_ingested_at) AS first_ingested, max(_ingested_at) AS last_ingested
FROM bronze_orders GROUP BY 1"""
