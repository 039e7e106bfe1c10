WITH products_kept AS (
    SELECT upc, descrip, size,
           CASE WHEN contains(upper(coalesce(descrip, '')), 'COCA') THEN 'COCA'
                WHEN contains(upper(coalesce(descrip, '')), 'COKE') THEN 'COKE'
                WHEN contains(upper(coalesce(descrip, '')), 'PEPSI') THEN 'PEPSI'
                WHEN contains(upper(coalesce(descrip, '')), 'SPRITE') THEN 'SPRITE'
                WHEN contains(upper(coalesce(descrip, '')), 'FANTA') THEN 'FANTA'
                WHEN contains(upper(coalesce(descrip, '')), '7UP') THEN '7UP'
                WHEN contains(upper(coalesce(descrip, '')), 'MOUNTAIN DEW') THEN 'MOUNTAIN DEW'
                WHEN contains(upper(coalesce(descrip, '')), 'DR PEPPER') THEN 'DR PEPPER'
                WHEN contains(upper(coalesce(descrip, '')), 'A&W') THEN 'A&W'
                WHEN contains(upper(coalesce(descrip, '')), 'SCHWEPPES') THEN 'SCHWEPPES'
                WHEN contains(upper(coalesce(descrip, '')), 'RC') THEN 'RC'
                WHEN contains(upper(coalesce(descrip, '')), 'SIERRA MIST') THEN 'SIERRA MIST'
                WHEN contains(upper(coalesce(descrip, '')), 'CRYSTAL PEPSI') THEN 'CRYSTAL PEPSI'
                ELSE 'OTHER' END AS brand,
           upper(coalesce(size, '') || ' ' || coalesce(descrip, '')) AS pack_text
    FROM products
    WHERE upc <> 179
      AND coalesce(
            contains(upper(descrip), 'COLA') OR contains(upper(descrip), 'SODA')
         OR contains(upper(descrip), 'SOFT') OR contains(upper(descrip), 'DRINK')
         OR contains(upper(descrip), 'PEPSI') OR contains(upper(descrip), 'COKE')
         OR contains(upper(descrip), 'COCA') OR contains(upper(descrip), 'SPRITE')
         OR contains(upper(descrip), 'FANTA') OR contains(upper(descrip), '7UP')
         OR contains(upper(descrip), 'DIET') OR contains(upper(descrip), 'ROOT BEER')
         OR contains(upper(descrip), 'GINGER ALE') OR contains(upper(descrip), 'MOUNTAIN DEW')
         OR contains(upper(descrip), 'DR PEPPER'), false)
), products_packed AS (
    SELECT upc, descrip, size, brand,
           CASE WHEN regexp_extract(pack_text, '(\d+)\s*OZ', 1) <> '' THEN regexp_extract(pack_text, '(\d+)\s*OZ', 1) || 'OZ'
                WHEN regexp_extract(pack_text, '(\d+)\s*L', 1) <> '' THEN regexp_extract(pack_text, '(\d+)\s*L', 1) || 'L'
                WHEN regexp_extract(pack_text, '(\d+)\s*PK', 1) <> '' THEN regexp_extract(pack_text, '(\d+)\s*PK', 1) || 'PK'
                ELSE NULL END AS pack
    FROM products_kept
), valid AS (
    SELECT m.store, m.week, m.upc, p.descrip, p.brand, p.pack, p.size,
           m.price / m.qty AS unit_price,
           m.price / m.qty * (1.0 - m.profit / 100.0) AS unit_cost,
           m.move AS units_sold,
           m.price * m.move / m.qty AS revenue,
           m.sale, m.profit
    FROM movement m JOIN products_packed p ON m.upc = p.upc
    WHERE m.upc <> 179 AND m.ok = 1 AND m.price > 0 AND m.qty > 0 AND m.sale IS NOT NULL AND m.sale <> ''
), bounds AS (
    SELECT quantile_cont(unit_price, 0.01) AS lo, quantile_cont(unit_price, 0.99) AS hi FROM valid
)
SELECT store, week, upc, descrip, brand, pack, size, unit_price, unit_cost,
       CASE WHEN unit_cost IS NULL THEN NULL
            ELSE 100.0 * least(greatest(1.0 - unit_cost / unit_price, -200.0), 200.0) END AS margin_pct,
       units_sold, revenue, 1 AS promo_flag, sale AS promo_code, profit, sale
FROM valid, bounds
WHERE unit_price BETWEEN lo AND hi
