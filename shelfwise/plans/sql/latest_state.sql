-- uses: clean_panel
SELECT upc, week, store, unit_price, unit_cost, margin_pct, units_sold, promo_code FROM (
    SELECT *, row_number() OVER (PARTITION BY upc ORDER BY week DESC, store, units_sold, unit_price, unit_cost,
                                 margin_pct) AS r
    FROM clean_panel
) WHERE r = 1
