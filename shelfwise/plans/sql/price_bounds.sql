-- uses: clean_panel
SELECT upc, greatest(0.5, 0.8 * min(unit_price)) AS min_price, 1.2 * max(unit_price) AS max_price
FROM clean_panel GROUP BY upc
