-- uses: dated_panel
SELECT CAST(timestamp AS DATE) AS date, coalesce(sum(revenue), 0.0) AS revenue,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units,
       coalesce(sum(unit_price * margin_pct / 100.0 * units_sold), 0.0) AS profit
FROM dated_panel WHERE timestamp IS NOT NULL GROUP BY 1
