-- uses: clean_panel
SELECT store, upc, week, units_sold,
       avg(units_sold) OVER w4 AS rolling_mean_4w, stddev_samp(units_sold) OVER w4 AS rolling_std_4w,
       avg(units_sold) OVER w8 AS rolling_mean_8w, stddev_samp(units_sold) OVER w8 AS rolling_std_8w,
       avg(units_sold) OVER w12 AS rolling_mean_12w, stddev_samp(units_sold) OVER w12 AS rolling_std_12w
FROM clean_panel
WINDOW w4 AS (PARTITION BY store, upc ORDER BY week, units_sold, unit_price, unit_cost, margin_pct, profit ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       w8 AS (PARTITION BY store, upc ORDER BY week, units_sold, unit_price, unit_cost, margin_pct, profit ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING),
       w12 AS (PARTITION BY store, upc ORDER BY week, units_sold, unit_price, unit_cost, margin_pct, profit ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
