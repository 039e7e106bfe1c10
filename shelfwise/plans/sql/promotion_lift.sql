WITH kept AS (
    SELECT upc FROM products
    WHERE upc <> 179 AND regexp_matches(upper(descrip),
        'COLA|SODA|SOFT|DRINK|PEPSI|COKE|COCA|SPRITE|FANTA|7UP|DIET|ROOT BEER|GINGER ALE|MOUNTAIN DEW|DR PEPPER')
), r AS (
    SELECT store, m.upc, week, move AS units, price / qty AS unit_price, nullif(sale, '') IS NOT NULL AS deal,
           CASE WHEN profit IS NOT NULL THEN price / qty * least(greatest(profit / 100.0, -200.0), 200.0) * move END AS amount
    FROM movement m JOIN kept ON m.upc = kept.upc
    WHERE ok = 1 AND price > 0 AND qty > 0 AND move IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, m.upc, week
        ORDER BY move, price / qty, sale NULLS FIRST, profit NULLS FIRST) = 1
), marked AS (
    SELECT *, lag(deal) OVER (PARTITION BY store, upc ORDER BY week) AS was_deal FROM r
), numbered AS (
    SELECT *, sum(CASE WHEN deal AND was_deal IS NOT TRUE THEN 1 ELSE 0 END) OVER (PARTITION BY store, upc ORDER BY week) AS n FROM marked
), promotions AS (
    SELECT store, upc, n, min(week) AS first_week, max(week) AS last_week, count(*) AS weeks, sum(units)::BIGINT AS units,
           sum(amount) AS profit_amount, nullif(count(amount), 0) AS known
    FROM numbered WHERE deal GROUP BY store, upc, n
), usual AS (
    SELECT store, upc, first_week, avg(units) AS units, avg(amount) AS amount FROM (
        SELECT p.store, p.upc, p.first_week, r.units, r.amount
        FROM promotions p JOIN r ON r.store = p.store AND r.upc = p.upc AND r.week < p.first_week AND NOT r.deal
        QUALIFY row_number() OVER (PARTITION BY p.store, p.upc, p.first_week ORDER BY r.week DESC) <= 8
    ) GROUP BY store, upc, first_week
)
SELECT p.store, p.upc, p.first_week, last_week, weeks, p.units, profit_amount,
       p.units - weeks * u.units AS extra_units, profit_amount - known * u.amount AS extra_profit
FROM promotions p LEFT JOIN usual u ON u.store = p.store AND u.upc = p.upc AND u.first_week = p.first_week
