SELECT TRY_CAST(TRY_STRPTIME(o.date, '%Y-%m-%d') AS DATE) AS date, TRY_CAST(o.value AS DOUBLE) AS cpi_bev
FROM (SELECT unnest(observations) AS o FROM cpi_responses WHERE series_id = 'CPIBEV_NSA')
