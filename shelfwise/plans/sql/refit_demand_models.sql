-- uses: product_week_series
WITH s AS (
    SELECT *, coalesce(unit_price / lag(unit_price) OVER (PARTITION BY upc ORDER BY week) - 1, 0.0) AS price_change
    FROM product_week_series
), m AS (
    SELECT upc, count(*) AS weeks, max(week) AS trained_through_week,
           avg(unit_price) AS p, avg(price_change) AS c, avg(units_sold) AS u,
           max(unit_price) - min(unit_price) AS p_spread, max(price_change) - min(price_change) AS c_spread
    FROM s WHERE units_sold IS NOT NULL GROUP BY upc
), sums AS (
    SELECT upc, sum((unit_price - p) * (unit_price - p)) AS pp, sum((price_change - c) * (price_change - c)) AS cc,
           sum((unit_price - p) * (price_change - c)) AS pc, sum((unit_price - p) * (units_sold - u)) AS pu,
           sum((price_change - c) * (units_sold - u)) AS cu
    FROM s JOIN m USING (upc) WHERE units_sold IS NOT NULL GROUP BY upc
), fits AS (
    SELECT *, CASE WHEN p_spread >= 1e-6 AND c_spread >= 1e-6 AND pc * pc <= (1 - 1e-6) * pp * cc THEN pp * cc - pc * pc END AS d
    FROM m JOIN sums USING (upc)
), coefs AS (
    SELECT *, (pu * cc - cu * pc) / d AS price_coef, (cu * pp - pu * pc) / d AS change_coef FROM fits
), versions AS (
    SELECT upc, max(version) AS latest FROM demand_models GROUP BY upc
)
SELECT upc, coalesce(latest, 0) + 1 AS version, trained_through_week, weeks,
       u - price_coef * p - change_coef * c AS intercept, price_coef, change_coef
FROM coefs LEFT JOIN versions USING (upc)
