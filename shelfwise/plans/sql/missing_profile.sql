-- uses: dated_panel
WITH c AS (
    SELECT count(*) AS n_rows,
           count(*) - count(store) AS store, count(*) - count(week) AS week, count(*) - count(upc) AS upc,
           count(*) - count(descrip) AS descrip, count(*) - count(brand) AS brand, count(*) - count(pack) AS pack,
           count(*) - count(size) AS size, count(*) - count(unit_price) AS unit_price,
           count(*) - count(unit_cost) AS unit_cost, count(*) - count(margin_pct) AS margin_pct,
           count(*) - count(units_sold) AS units_sold, count(*) - count(revenue) AS revenue,
           count(*) - count(promo_flag) AS promo_flag, count(*) - count(promo_code) AS promo_code,
           count(*) - count(profit) AS profit, count(*) - count(sale) AS sale,
           count(*) - count(start_date) AS start_date, count(*) - count(end_date) AS end_date,
           count(*) - count(timestamp) AS timestamp, count(*) - count(special_events) AS special_events
    FROM dated_panel
)
SELECT column_name AS "column", CAST(n_rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls,
       CASE WHEN n_rows = 0 THEN NULL ELSE 100.0 * nulls / n_rows END AS null_pct
FROM (UNPIVOT c ON store, week, upc, descrip, brand, pack, size, unit_price, unit_cost, margin_pct, units_sold,
      revenue, promo_flag, promo_code, profit, sale, start_date, end_date, timestamp, special_events
      INTO NAME column_name VALUE nulls)
