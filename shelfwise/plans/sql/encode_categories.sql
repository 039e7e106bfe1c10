-- uses: clean_panel
WITH b AS (SELECT brand, CAST(row_number() OVER (ORDER BY brand) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT brand FROM clean_panel WHERE week <= 300 AND brand IS NOT NULL)),
p AS (SELECT promo_code, CAST(row_number() OVER (ORDER BY promo_code) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT promo_code FROM clean_panel WHERE week <= 300 AND promo_code IS NOT NULL))
SELECT c.store, c.upc, c.week, c.brand, c.promo_code,
       coalesce(b.code, (SELECT CAST(count(*) AS INTEGER) FROM b)) AS brand_encoded,
       coalesce(p.code, (SELECT CAST(count(*) AS INTEGER) FROM p)) AS promo_code_encoded
FROM clean_panel c LEFT JOIN b ON c.brand = b.brand LEFT JOIN p ON c.promo_code = p.promo_code
