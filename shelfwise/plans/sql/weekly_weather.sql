SELECT CAST(date_trunc('week', time) AS DATE) AS week,
       avg(tavg) AS temp_mean, max(tmax) AS temp_max, coalesce(sum(prcp), 0.0) AS precip_sum
FROM weather_daily GROUP BY 1
