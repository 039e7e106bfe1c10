-- uses: product_week_series, active_demand_models
WITH RECURSIVE s AS (
    SELECT p.upc, p.week, p.unit_price, p.unit_cost, m.intercept, m.price_coef,
           coalesce(m.change_coef, CAST(0 AS DOUBLE)) AS cc,
           avg(CAST(p.units_sold AS DOUBLE)) OVER (PARTITION BY p.upc) AS threshold,
           row_number() OVER (PARTITION BY p.upc ORDER BY p.week) AS rn
    FROM product_week_series p JOIN active_demand_models m USING (upc)
), walk AS (
    SELECT upc, rn, week, unit_price, unit_cost, intercept, price_coef, cc, threshold,
           unit_price AS price, CAST(0 AS DOUBLE) AS change,
           greatest(CAST(0 AS DOUBLE), intercept + price_coef * unit_price + cc * CAST(0 AS DOUBLE)) AS pred_units
    FROM s WHERE rn = 1
    UNION ALL
    SELECT n.upc, n.rn, n.week, n.unit_price, n.unit_cost, n.intercept, n.price_coef, n.cc, n.threshold,
           x.price, x.change, greatest(CAST(0 AS DOUBLE), n.intercept + n.price_coef * x.price + n.cc * x.change)
    FROM walk w
    JOIN s n ON n.upc = w.upc AND n.rn = w.rn + 1
    CROSS JOIN LATERAL (
        SELECT least(greatest(w.price * (1.0 + c.ch), CAST(0.5 AS DOUBLE)), CAST(10 AS DOUBLE)) AS price, c.ch AS change
        FROM (SELECT CASE WHEN w.pred_units > n.threshold THEN CAST(0.05 AS DOUBLE) ELSE CAST(-0.05 AS DOUBLE) END AS ch) c
    ) x
)
SELECT upc, week, unit_price AS original_price, price, change, pred_units, price * pred_units AS pred_revenue,
       (price - coalesce(unit_cost, 0.7 * price)) * pred_units AS pred_profit
FROM walk
