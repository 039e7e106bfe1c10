-- uses: dated_panel
WITH x AS (
    SELECT month(timestamp) AS month, CAST(revenue AS DECIMAL(38, 10)) AS r, CAST(units_sold AS DECIMAL(38, 10)) AS u,
           CAST(unit_price * margin_pct / 100.0 * units_sold AS DECIMAL(38, 10)) AS p
    FROM dated_panel WHERE timestamp IS NOT NULL
)
SELECT CAST(month AS INTEGER) AS month,
       CAST(round_even(coalesce(sum(r), 0), 2) AS DOUBLE) AS revenue_sum, CAST(round_even(avg(r), 2) AS DOUBLE) AS revenue_mean,
       CAST(round_even(coalesce(sum(u), 0), 2) AS DOUBLE) AS units_sum, CAST(round_even(avg(u), 2) AS DOUBLE) AS units_mean,
       CAST(round_even(coalesce(sum(p), 0), 2) AS DOUBLE) AS profit_sum, CAST(round_even(avg(p), 2) AS DOUBLE) AS profit_mean
FROM x GROUP BY month
