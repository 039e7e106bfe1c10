WITH flags AS (
    SELECT upc,
           bool_or(coalesce(
                contains(upper(descrip), 'COLA') OR contains(upper(descrip), 'SODA')
             OR contains(upper(descrip), 'SOFT') OR contains(upper(descrip), 'DRINK')
             OR contains(upper(descrip), 'PEPSI') OR contains(upper(descrip), 'COKE')
             OR contains(upper(descrip), 'COCA') OR contains(upper(descrip), 'SPRITE')
             OR contains(upper(descrip), 'FANTA') OR contains(upper(descrip), '7UP')
             OR contains(upper(descrip), 'DIET') OR contains(upper(descrip), 'ROOT BEER')
             OR contains(upper(descrip), 'GINGER ALE') OR contains(upper(descrip), 'MOUNTAIN DEW')
             OR contains(upper(descrip), 'DR PEPPER'), false)) AS any_soft
    FROM products GROUP BY upc
), tagged AS (
    SELECT m.*, f.any_soft,
           CASE WHEN m.upc IS NULL THEN 'null_upc'
                WHEN m.upc = 179 THEN 'placeholder'
                WHEN f.any_soft IS NULL THEN 'no_product'
                WHEN NOT f.any_soft THEN 'not_soft_drink'
                WHEN NOT coalesce(m.ok = 1 AND m.price > 0 AND m.qty > 0, false) THEN 'invalid'
                WHEN m.sale IS NULL OR m.sale = '' THEN 'no_deal'
                ELSE NULL END AS reason0,
           m.price / m.qty AS unit_price
    FROM movement m LEFT JOIN flags f ON m.upc = f.upc
), bounds AS (
    SELECT quantile_cont(unit_price, 0.01) AS lo, quantile_cont(unit_price, 0.99) AS hi
    FROM tagged WHERE reason0 IS NULL
), reasons AS (
    SELECT coalesce(reason0, CASE WHEN unit_price BETWEEN lo AND hi THEN 'kept' ELSE 'price_outlier' END) AS reason
    FROM tagged, bounds
), rules(rule, ord) AS (
    VALUES ('null_upc', 0), ('placeholder', 1), ('no_product', 2), ('not_soft_drink', 3),
           ('invalid', 4), ('no_deal', 5), ('price_outlier', 6), ('kept', 7)
)
SELECT r.rule, CAST(count(x.reason) AS BIGINT) AS rows
FROM rules r LEFT JOIN reasons x ON x.reason = r.rule
GROUP BY r.rule, r.ord ORDER BY r.ord
