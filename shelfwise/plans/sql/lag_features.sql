-- uses: clean_panel
SELECT store, upc, week, units_sold,
       lag(units_sold, 1) OVER w AS lag_units_1w, lag(units_sold, 2) OVER w AS lag_units_2w,
       lag(units_sold, 3) OVER w AS lag_units_3w, lag(units_sold, 4) OVER w AS lag_units_4w
FROM clean_panel
WINDOW w AS (PARTITION BY store, upc ORDER BY week, units_sold, unit_price, unit_cost, margin_pct, profit)
