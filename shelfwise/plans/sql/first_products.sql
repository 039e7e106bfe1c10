-- uses: clean_panel
SELECT upc, CAST(row_number() OVER (ORDER BY pos, upc) AS INTEGER) AS rank
FROM (SELECT upc, min(store) AS pos FROM clean_panel GROUP BY upc)
ORDER BY pos, upc LIMIT 10
