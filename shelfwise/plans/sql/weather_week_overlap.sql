-- uses: dated_panel, weekly_weather
SELECT DISTINCT CAST(date_trunc('week', timestamp) AS DATE) AS week FROM dated_panel WHERE timestamp IS NOT NULL
INTERSECT
SELECT week FROM weekly_weather
