-- uses: product_week_series
SELECT upc, sum((unit_price - unit_price * (1.0 - margin_pct / 100.0)) * units_sold) AS historical_profit,
       CAST(sum(units_sold) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS weeks
FROM product_week_series GROUP BY upc
