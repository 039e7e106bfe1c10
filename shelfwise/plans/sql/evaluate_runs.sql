WITH r AS (SELECT run_id, min(policy) AS policy, coalesce(sum(reward), 0.0) AS total FROM price_decisions GROUP BY run_id)
SELECT policy, CAST(count(*) AS BIGINT) AS runs, avg(total) AS mean_total_reward, min(total) AS min_total_reward,
       max(total) AS max_total_reward
FROM r GROUP BY policy
