-- uses: product_week_series, first_products
SELECT upc, week, store, unit_price, unit_cost, margin_pct, units_sold FROM (
    SELECT p.*, max(CAST(p.week = 100 AS INTEGER)) OVER (PARTITION BY p.upc) AS has_start
    FROM product_week_series p WHERE p.upc IN (SELECT upc FROM first_products)
) WHERE has_start = 0 OR week >= 100
