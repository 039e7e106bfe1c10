SELECT store, week, CAST(sum(move) AS BIGINT) AS units, sum(price * move / qty) AS revenue,
       CAST(count(*) AS BIGINT) AS records
FROM movement
WHERE ok = 1 AND price > 0 AND qty > 0 AND move IS NOT NULL
GROUP BY store, week
