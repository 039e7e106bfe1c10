-- uses: dated_panel
WITH per AS (
    SELECT week,
           avg(CAST(store IS NULL AS DOUBLE)) AS store, avg(CAST(upc IS NULL AS DOUBLE)) AS upc,
           avg(CAST(descrip IS NULL AS DOUBLE)) AS descrip, avg(CAST(brand IS NULL AS DOUBLE)) AS brand,
           avg(CAST(pack IS NULL AS DOUBLE)) AS pack, avg(CAST(size IS NULL AS DOUBLE)) AS size,
           avg(CAST(unit_price IS NULL AS DOUBLE)) AS unit_price, avg(CAST(unit_cost IS NULL AS DOUBLE)) AS unit_cost,
           avg(CAST(margin_pct IS NULL AS DOUBLE)) AS margin_pct, avg(CAST(units_sold IS NULL AS DOUBLE)) AS units_sold,
           avg(CAST(revenue IS NULL AS DOUBLE)) AS revenue, avg(CAST(promo_flag IS NULL AS DOUBLE)) AS promo_flag,
           avg(CAST(promo_code IS NULL AS DOUBLE)) AS promo_code, avg(CAST(profit IS NULL AS DOUBLE)) AS profit,
           avg(CAST(sale IS NULL AS DOUBLE)) AS sale, avg(CAST(start_date IS NULL AS DOUBLE)) AS start_date,
           avg(CAST(end_date IS NULL AS DOUBLE)) AS end_date, avg(CAST(timestamp IS NULL AS DOUBLE)) AS timestamp,
           avg(CAST(special_events IS NULL AS DOUBLE)) AS special_events
    FROM dated_panel GROUP BY week
)
SELECT week, column_name AS "column", null_share
FROM (UNPIVOT per ON store, upc, descrip, brand, pack, size, unit_price, unit_cost, margin_pct, units_sold, revenue,
      promo_flag, promo_code, profit, sale, start_date, end_date, timestamp, special_events
      INTO NAME column_name VALUE null_share)
