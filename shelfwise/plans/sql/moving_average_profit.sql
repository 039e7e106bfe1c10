WITH r AS (SELECT run_id, min(policy) AS policy, coalesce(sum(reward), 0.0) AS total_reward
           FROM price_decisions GROUP BY run_id)
SELECT policy, run_id, total_reward,
       CASE WHEN count(*) OVER w = 20 THEN avg(total_reward) OVER w END AS ma20
FROM r
WINDOW w AS (PARTITION BY policy ORDER BY run_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
