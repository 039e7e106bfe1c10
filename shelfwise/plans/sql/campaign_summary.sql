-- uses: uplift_by_product
SELECT CAST(count(*) AS BIGINT) AS products, coalesce(sum(ai_profit), 0.0) AS total_ai_profit,
       coalesce(sum(historical_profit), 0.0) AS total_historical, coalesce(sum(uplift), 0.0) AS total_uplift,
       CASE WHEN coalesce(sum(historical_profit), 0.0) = 0 THEN NULL
            ELSE 100.0 * coalesce(sum(uplift), 0.0) / sum(historical_profit) END AS uplift_pct
FROM uplift_by_product
