-- uses: dated_panel, cpi_monthly, weekly_weather
WITH idx AS (SELECT date, avg(cpi_bev) AS cpi_bev FROM cpi_monthly GROUP BY date),
base AS (SELECT avg(cpi_bev) AS base FROM cpi_monthly WHERE year(date) = 1997),
j AS (
    SELECT d.*, CAST(date_trunc('week', d.timestamp) AS DATE) AS panel_week,
           month(d.timestamp) AS month, CAST(weekofyear(d.timestamp) AS INTEGER) AS weekofyr,
           i.cpi_bev,
           d.unit_price * b.base / i.cpi_bev AS price_real,
           d.unit_cost * b.base / i.cpi_bev AS cost_real,
           w.temp_mean AS temp_mean0, w.temp_max AS temp_max0, w.precip_sum AS precip_sum0
    FROM dated_panel d
    LEFT JOIN idx i ON i.date = CAST(date_trunc('month', d.timestamp) AS DATE)
    CROSS JOIN base b
    LEFT JOIN weekly_weather w ON w.week = CAST(date_trunc('week', d.timestamp) AS DATE)
), f AS (
    SELECT *,
           CAST(temp_mean0 IS NULL AS INTEGER) AS weather_missing_flag,
           coalesce(last_value(temp_mean0 IGNORE NULLS) OVER (PARTITION BY store, upc ORDER BY week, units_sold, unit_price, unit_cost, margin_pct, profit
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(temp_mean0 IGNORE NULLS) OVER (PARTITION BY store, upc ORDER BY week, units_sold, unit_price, unit_cost, margin_pct, profit
                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temp_mean,
           lag(units_sold, 1) OVER (PARTITION BY store, upc ORDER BY week, units_sold, unit_price, unit_cost, margin_pct, profit) AS lag_units_1w,
           median(price_real) OVER (PARTITION BY upc, timestamp) AS ref_price
    FROM j
)
SELECT store, week, upc, brand, pack, unit_price, unit_cost, margin_pct, units_sold, revenue, promo_flag,
       promo_code, profit, timestamp, panel_week, month, weekofyr, cpi_bev, price_real, cost_real,
       temp_mean, coalesce(temp_max0, temp_mean) AS temp_max, coalesce(precip_sum0, 0.0) AS precip_sum,
       weather_missing_flag, lag_units_1w, ref_price
FROM f
WHERE price_real IS NOT NULL AND lag_units_1w IS NOT NULL
