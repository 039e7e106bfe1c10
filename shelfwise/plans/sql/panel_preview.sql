-- uses: clean_panel
SELECT * FROM clean_panel
ORDER BY store, upc, week, descrip NULLS FIRST, brand NULLS FIRST, pack NULLS FIRST, size NULLS FIRST,
         unit_price NULLS FIRST, unit_cost NULLS FIRST, margin_pct NULLS FIRST, units_sold NULLS FIRST,
         revenue NULLS FIRST, promo_flag NULLS FIRST, promo_code NULLS FIRST, profit NULLS FIRST, sale NULLS FIRST
LIMIT 5
