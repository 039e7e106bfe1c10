-- uses: value_counts
WITH names(column_name, ord) AS (
    VALUES ('descrip', 0), ('brand', 1), ('pack', 2), ('size', 3), ('promo_code', 4), ('sale', 5),
           ('special_events', 6)
), ranked AS (
    SELECT "column" AS column_name, value, n,
           row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS r,
           sum(n) OVER (PARTITION BY "column") AS total, count(*) OVER (PARTITION BY "column") AS uniq
    FROM value_counts
)
SELECT m.column_name AS "column", CAST(coalesce(r.total, 0) AS BIGINT) AS count,
       CAST(coalesce(r.uniq, 0) AS BIGINT) AS "unique", r.value AS top, CAST(r.n AS BIGINT) AS freq
FROM names m LEFT JOIN (SELECT * FROM ranked WHERE r = 1) r USING (column_name)
ORDER BY m.ord
