-- uses: dated_panel
SELECT CAST(count(*) FILTER (WHERE profit > 0) AS BIGINT) AS positive_rows,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE profit > 0) / count(*) END AS positive_pct,
       CAST(count(*) FILTER (WHERE profit < 0) AS BIGINT) AS negative_rows,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE profit < 0) / count(*) END AS negative_pct,
       coalesce(sum(unit_price * margin_pct / 100.0 * units_sold), 0.0) AS total_profit
FROM dated_panel
