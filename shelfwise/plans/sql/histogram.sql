-- uses: dated_panel
WITH long AS (
    SELECT measure, v FROM (
        UNPIVOT (SELECT unit_price, CAST(units_sold AS DOUBLE) AS units_sold, revenue, margin_pct, unit_cost, profit,
                        ln(1 + revenue) AS log_revenue FROM dated_panel)
        ON unit_price, units_sold, revenue, margin_pct, unit_cost, profit, log_revenue
        INTO NAME measure VALUE v)
    WHERE v IS NOT NULL
), edges AS (
    SELECT measure,
           CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM long GROUP BY measure
), e AS (SELECT measure, lo, (hi - lo) / 100 AS width FROM edges),
counts AS (
    SELECT l.measure, CAST(least(floor((l.v - e.lo) / e.width), 99) AS INTEGER) AS bin, count(*) AS n
    FROM long l JOIN e USING (measure) GROUP BY ALL
), grid AS (SELECT measure, lo, width, CAST(b AS INTEGER) AS bin FROM e, range(0, 100) t(b))
SELECT g.measure, g.bin, g.lo + g.bin * g.width AS bin_lo, g.lo + (g.bin + 1) * g.width AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c USING (measure, bin)
