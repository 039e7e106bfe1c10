-- uses: dated_panel, cpi_monthly
WITH idx AS (SELECT date, avg(cpi_bev) AS cpi_bev FROM cpi_monthly GROUP BY date),
base AS (SELECT avg(cpi_bev) AS base FROM cpi_monthly WHERE year(date) = 1997)
SELECT d.upc, d.timestamp, median(d.unit_price * b.base / i.cpi_bev) AS ref_price,
       CAST(count(DISTINCT d.store) AS BIGINT) AS stores
FROM dated_panel d
LEFT JOIN idx i ON i.date = CAST(date_trunc('month', d.timestamp) AS DATE)
CROSS JOIN base b
WHERE d.timestamp IS NOT NULL
GROUP BY d.upc, d.timestamp
