-- uses: clean_panel
SELECT brand, CAST(count(*) AS BIGINT) AS rows FROM clean_panel GROUP BY brand ORDER BY rows DESC, brand LIMIT 20
