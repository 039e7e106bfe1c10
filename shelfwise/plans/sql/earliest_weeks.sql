-- uses: weekly_weather
SELECT week, CAST(row_number() OVER (ORDER BY week) AS INTEGER) AS rank, temp_mean, temp_max, precip_sum
FROM weekly_weather ORDER BY week LIMIT 20
