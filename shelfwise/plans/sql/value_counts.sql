-- uses: dated_panel
SELECT column_name AS "column", value, CAST(count(*) AS BIGINT) AS n
FROM (UNPIVOT (SELECT descrip, brand, pack, size, promo_code, sale, special_events FROM dated_panel)
      ON descrip, brand, pack, size, promo_code, sale, special_events INTO NAME column_name VALUE value)
WHERE value IS NOT NULL
GROUP BY column_name, value
