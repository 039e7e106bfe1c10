SELECT policy, CAST(count(*) AS BIGINT) AS steps, CAST(count(reward) AS BIGINT) AS logged,
       coalesce(sum(units), 0.0) AS units, coalesce(sum(reward), 0.0) AS reward,
       avg(CAST(action IN (3, 4) AS DOUBLE)) AS share_up, avg(CAST(action IN (0, 1) AS DOUBLE)) AS share_down,
       avg(new_price / price - 1) AS mean_price_change
FROM price_decisions GROUP BY policy
