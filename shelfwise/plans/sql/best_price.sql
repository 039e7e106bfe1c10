-- uses: price_what_if
SELECT upc, action, new_price, pred_units, pred_profit FROM (
    SELECT *, row_number() OVER (PARTITION BY upc ORDER BY pred_profit DESC NULLS LAST, action) AS r FROM price_what_if
) WHERE r = 1
