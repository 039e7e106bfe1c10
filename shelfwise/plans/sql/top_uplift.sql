-- uses: uplift_by_product
SELECT upc, CAST(row_number() OVER (ORDER BY uplift DESC, upc) AS INTEGER) AS rank, historical_profit, ai_profit, uplift
FROM uplift_by_product WHERE uplift IS NOT NULL ORDER BY uplift DESC, upc LIMIT 50
