-- uses: dated_panel
SELECT CAST(isodow(timestamp) - 1 AS INTEGER) AS weekday, avg(revenue) AS mean_revenue
FROM dated_panel WHERE timestamp IS NOT NULL GROUP BY 1
