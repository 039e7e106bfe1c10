-- uses: backtest_rule, historical_profit
SELECT a.upc, h.historical_profit, a.ai_profit, a.ai_profit - h.historical_profit AS uplift
FROM (SELECT upc, sum(pred_profit) AS ai_profit FROM backtest_rule GROUP BY upc) a
LEFT JOIN historical_profit h USING (upc)
