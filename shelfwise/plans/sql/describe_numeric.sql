-- uses: dated_panel
WITH long AS (
    UNPIVOT (SELECT CAST(store AS DOUBLE) AS store, CAST(week AS DOUBLE) AS week, CAST(upc AS DOUBLE) AS upc,
                    unit_price, unit_cost, margin_pct, CAST(units_sold AS DOUBLE) AS units_sold, revenue,
                    CAST(promo_flag AS DOUBLE) AS promo_flag, profit FROM dated_panel)
    ON store, week, upc, unit_price, unit_cost, margin_pct, units_sold, revenue, promo_flag, profit
    INTO NAME column_name VALUE v
), names(column_name, ord) AS (
    VALUES ('store', 0), ('week', 1), ('upc', 2), ('unit_price', 3), ('unit_cost', 4), ('margin_pct', 5),
           ('units_sold', 6), ('revenue', 7), ('promo_flag', 8), ('profit', 9)
), stats AS (
    SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
           quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS mx
    FROM long GROUP BY column_name
)
SELECT n.column_name AS "column", CAST(coalesce(s.n, 0) AS BIGINT) AS count, s.mean,
       CASE WHEN s.n >= 2 THEN s.std END AS std, s.mn AS min, s.q25, s.q50, s.q75, s.mx AS max
FROM names n LEFT JOIN stats s USING (column_name) ORDER BY n.ord
