-- uses: backtest_rule
SELECT upc, week, pred_profit AS reward_raw, 10.0 * tanh(pred_profit / 2000.0) AS reward_tanh,
       pred_profit / 100.0 AS reward_scaled
FROM backtest_rule
