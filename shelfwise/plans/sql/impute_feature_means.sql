-- uses: enriched_panel
WITH m AS (
    SELECT coalesce(avg(cpi_bev), 0.0) AS cpi_bev, coalesce(avg(price_real), 0.0) AS price_real,
           coalesce(avg(cost_real), 0.0) AS cost_real, coalesce(avg(temp_mean), 0.0) AS temp_mean,
           coalesce(avg(temp_max), 0.0) AS temp_max, coalesce(avg(precip_sum), 0.0) AS precip_sum,
           coalesce(avg(ref_price), 0.0) AS ref_price, coalesce(avg(margin_pct), 0.0) AS margin_pct,
           coalesce(avg(unit_price), 0.0) AS unit_price
    FROM enriched_panel WHERE week <= 300
)
SELECT e.store, e.upc, e.week, coalesce(e.cpi_bev, m.cpi_bev) AS cpi_bev,
       coalesce(e.price_real, m.price_real) AS price_real, coalesce(e.cost_real, m.cost_real) AS cost_real,
       coalesce(e.temp_mean, m.temp_mean) AS temp_mean, coalesce(e.temp_max, m.temp_max) AS temp_max,
       coalesce(e.precip_sum, m.precip_sum) AS precip_sum, coalesce(e.ref_price, m.ref_price) AS ref_price,
       coalesce(e.margin_pct, m.margin_pct) AS margin_pct, coalesce(e.unit_price, m.unit_price) AS unit_price
FROM enriched_panel e CROSS JOIN m
