-- uses: product_week_series, active_demand_models
WITH s AS (
    SELECT upc, week, unit_price,
           coalesce(unit_price / lag(unit_price) OVER (PARTITION BY upc ORDER BY week) - 1, 0.0) AS price_change
    FROM product_week_series
)
SELECT s.upc, s.week, s.unit_price, s.price_change,
       greatest(0.0, m.intercept + m.price_coef * s.unit_price + coalesce(m.change_coef, 0.0) * s.price_change) AS pred_units
FROM s JOIN active_demand_models m USING (upc)
