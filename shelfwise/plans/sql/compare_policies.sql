-- uses: backtest_rule, historical_profit
SELECT 'historical' AS policy, coalesce(sum(historical_profit), 0.0) AS profit,
       coalesce(CAST(sum(units) AS DOUBLE), 0.0) AS units
FROM historical_profit WHERE upc IN (SELECT upc FROM backtest_rule)
UNION ALL
SELECT 'rule', coalesce(sum(pred_profit), 0.0), coalesce(sum(pred_units), 0.0) FROM backtest_rule
