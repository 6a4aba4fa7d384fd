"""DuckDB reference queries that tests use to verify the model outputs expressible in SQL."""

from tiffin.plans.sql import DELIVERIES_CTE

QUOTE_CORRECTION_ERRORS = f"""
WITH {DELIVERIES_CTE},
quoted AS (
    SELECT *, created_ts::DATE AS test_date FROM deliveries WHERE quote IS NOT NULL AND restaurant_id IS NOT NULL),
lines AS (
    SELECT d.restaurant_id, d.test_date, count(t.quote) AS training_rows,
           training_rows >= 20 AND count(DISTINCT t.quote) > 1 AS fitted,
           regr_slope(t.minutes, t.quote) AS slope, regr_intercept(t.minutes, t.quote) AS intercept
    FROM (SELECT DISTINCT restaurant_id, test_date FROM quoted) d
    LEFT JOIN quoted t ON t.restaurant_id = d.restaurant_id AND t.delivered_ts::DATE < d.test_date
    GROUP BY 1, 2)
SELECT restaurant_id, test_date, training_rows, count(*) AS test_rows, fitted,
       avg(abs(if(fitted, intercept + slope * quote, quote) - minutes)) AS model_mae,
       avg(abs(quote - minutes)) AS quote_mae
FROM quoted JOIN lines USING (restaurant_id, test_date) GROUP BY ALL"""
