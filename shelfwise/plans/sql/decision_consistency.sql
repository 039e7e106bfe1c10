WITH d AS (
    SELECT decision_id, price, new_price,
           CASE action WHEN 0 THEN -0.10 WHEN 1 THEN -0.05 WHEN 2 THEN 0.0 WHEN 3 THEN 0.05 WHEN 4 THEN 0.10 END AS change
    FROM price_decisions
), e AS (SELECT *, least(greatest(price * (1.0 + change), 0.5), 10.0) AS expected_price FROM d)
SELECT decision_id, CAST(change AS DOUBLE) AS change, expected_price,
       coalesce(abs(new_price - expected_price) <= 1e-6 * greatest(1.0, abs(expected_price)), false) AS consistent
FROM e
