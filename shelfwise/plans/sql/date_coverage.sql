-- uses: dated_panel
SELECT min(timestamp) AS first_date, max(timestamp) AS last_date, CAST(count(DISTINCT timestamp) AS BIGINT) AS dates
FROM dated_panel
