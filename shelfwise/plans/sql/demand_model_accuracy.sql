-- uses: product_week_series
WITH s AS (
    SELECT *, coalesce(unit_price / lag(unit_price) OVER w - 1, 0.0) AS price_change, lag(units_sold) OVER w AS previous_units
    FROM product_week_series WINDOW w AS (PARTITION BY upc ORDER BY week)
), judged AS (
    SELECT m.*, s.units_sold, s.previous_units,
           greatest(0.0, m.intercept + m.price_coef * s.unit_price + coalesce(m.change_coef, 0.0) * s.price_change) - s.units_sold AS error
    FROM s JOIN demand_models m ON m.upc = s.upc AND m.trained_through_week < s.week
    WHERE s.units_sold IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.upc, s.week ORDER BY m.version DESC, m.model_id DESC) = 1
)
SELECT model_id, upc, version, count(*) AS weeks, avg(units_sold) AS mean_units, avg(abs(error)) AS mae, avg(error) AS bias,
       avg(abs(previous_units - units_sold)) AS naive_mae
FROM judged GROUP BY model_id, upc, version
