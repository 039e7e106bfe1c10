-- uses: latest_state, active_demand_models
WITH grid(action, change) AS (VALUES (0, -0.10), (1, -0.05), (2, 0.0), (3, 0.05), (4, 0.10)),
c AS (
    SELECT l.upc, l.unit_price, l.unit_cost, m.intercept, m.price_coef, m.change_coef, g.action,
           CAST(g.change AS DOUBLE) AS change,
           least(greatest(l.unit_price * (1.0 + least(greatest(CAST(g.change AS DOUBLE), -0.10), 0.10)), 0.5), 10.0) AS new_price
    FROM latest_state l JOIN active_demand_models m USING (upc) CROSS JOIN grid g
), u AS (
    SELECT *, greatest(0.0, intercept + price_coef * new_price + coalesce(change_coef, 0.0) * change) AS pred_units,
           coalesce(unit_cost, 0.7 * unit_price) AS cost
    FROM c
)
SELECT upc, CAST(action AS INTEGER) AS action, change, new_price, new_price / unit_price - 1 AS realised_change,
       pred_units, new_price * pred_units AS pred_revenue, (new_price - cost) * pred_units AS pred_profit
FROM u
