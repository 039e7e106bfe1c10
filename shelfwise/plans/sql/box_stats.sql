-- uses: dated_panel
WITH long AS (
    SELECT measure, v FROM (
        UNPIVOT (SELECT revenue, CAST(units_sold AS DOUBLE) AS units_sold, unit_price, profit, margin_pct, unit_cost
                 FROM dated_panel)
        ON revenue, units_sold, unit_price, profit, margin_pct, unit_cost INTO NAME measure VALUE v)
    WHERE v IS NOT NULL
), names(measure, ord) AS (
    VALUES ('revenue', 0), ('units_sold', 1), ('unit_price', 2), ('profit', 3), ('margin_pct', 4), ('unit_cost', 5)
), q AS (
    SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM long GROUP BY measure
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (
    SELECT l.measure, min(CASE WHEN l.v >= f.lo THEN l.v END) AS lower_whisker,
           max(CASE WHEN l.v <= f.hi THEN l.v END) AS upper_whisker,
           count(*) FILTER (WHERE l.v < f.lo OR l.v > f.hi) AS outliers
    FROM long l JOIN f USING (measure) GROUP BY l.measure
)
SELECT n.measure, f.q1, f.median, f.q3, w.lower_whisker, w.upper_whisker, CAST(coalesce(w.outliers, 0) AS BIGINT) AS outliers
FROM names n LEFT JOIN f USING (measure) LEFT JOIN w USING (measure) ORDER BY n.ord
