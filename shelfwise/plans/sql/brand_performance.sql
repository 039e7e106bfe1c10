-- uses: dated_panel
WITH per AS (
    SELECT brand, coalesce(sum(CAST(revenue AS DECIMAL(38, 10))), 0) AS rev,
           coalesce(sum(CAST(unit_price * margin_pct / 100.0 * units_sold AS DECIMAL(38, 10))), 0) AS prof,
           CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units,
           avg(CAST(margin_pct AS DECIMAL(38, 10))) AS margin,
           CAST(count(upc) AS BIGINT) AS transactions
    FROM dated_panel GROUP BY brand
)
SELECT brand, CAST(round_even(rev, 2) AS DOUBLE) AS total_revenue, CAST(round_even(prof, 2) AS DOUBLE) AS total_profit,
       total_units, CAST(round_even(margin, 2) AS DOUBLE) AS avg_margin, transactions
FROM per ORDER BY rev DESC, brand ASC LIMIT 20
