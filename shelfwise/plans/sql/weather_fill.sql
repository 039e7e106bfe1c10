-- uses: dated_panel, weekly_weather
WITH j AS (
    SELECT d.store, d.upc, d.week, d.units_sold, d.unit_price, d.unit_cost, d.margin_pct, d.profit, w.temp_mean AS t0, w.temp_max AS x0, w.precip_sum AS p0
    FROM dated_panel d LEFT JOIN weekly_weather w ON w.week = CAST(date_trunc('week', d.timestamp) AS DATE)
), f AS (
    SELECT *, coalesce(
        last_value(t0 IGNORE NULLS) OVER (PARTITION BY store, upc ORDER BY week, units_sold, unit_price, unit_cost, margin_pct, profit
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        first_value(t0 IGNORE NULLS) OVER (PARTITION BY store, upc ORDER BY week, units_sold, unit_price, unit_cost, margin_pct, profit
                                           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temp_mean
    FROM j
)
SELECT store, upc, week, temp_mean, coalesce(x0, temp_mean) AS temp_max, coalesce(p0, 0.0) AS precip_sum,
       CAST(t0 IS NULL AS INTEGER) AS weather_missing_flag
FROM f
