-- uses: enriched_panel
SELECT store, upc, week, price_real, ref_price,
       CASE WHEN ref_price IS NULL OR ref_price = 0 THEN NULL ELSE price_real / ref_price END AS price_vs_ref_ratio,
       CASE WHEN ref_price IS NULL OR ref_price = 0 OR price_real IS NULL THEN NULL
            ELSE greatest(0.0, 1.0 - price_real / ref_price) END AS discount_depth
FROM enriched_panel
