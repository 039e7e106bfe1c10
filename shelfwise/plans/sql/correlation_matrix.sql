-- uses: dated_panel
WITH rows AS (
    SELECT row_number() OVER () AS rid, CAST(store AS DOUBLE) AS store, CAST(week AS DOUBLE) AS week, unit_price,
           unit_cost, margin_pct, CAST(units_sold AS DOUBLE) AS units_sold, revenue,
           CAST(promo_flag AS DOUBLE) AS promo_flag, profit
    FROM dated_panel
), long AS (
    UNPIVOT rows ON store, week, unit_price, unit_cost, margin_pct, units_sold, revenue, promo_flag, profit
    INTO NAME col VALUE v
), pairs AS (
    SELECT a.col AS x, b.col AS y,
           regr_sxy(b.v, a.v) AS sxy, regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy, regr_count(b.v, a.v) AS n
    FROM long a JOIN long b ON a.rid = b.rid
    GROUP BY a.col, b.col
), names(col) AS (
    VALUES ('store'), ('week'), ('unit_price'), ('unit_cost'), ('margin_pct'), ('units_sold'), ('revenue'),
           ('promo_flag'), ('profit')
)
SELECT nx.col AS x, ny.col AS y,
       CASE WHEN p.n >= 2 AND p.sxx > 0 AND p.syy > 0
            THEN CASE WHEN nx.col = ny.col THEN 1.0 ELSE greatest(least(p.sxy / sqrt(p.sxx * p.syy), 1.0), -1.0) END
       END AS corr
FROM names nx CROSS JOIN names ny LEFT JOIN pairs p ON p.x = nx.col AND p.y = ny.col
