-- uses: clean_panel
SELECT store, upc, week, unit_price,
       coalesce(unit_price / lag(unit_price, 1) OVER (PARTITION BY store, upc ORDER BY week, units_sold, unit_price, unit_cost, margin_pct, profit) - 1,
                0.0) AS price_change
FROM clean_panel
