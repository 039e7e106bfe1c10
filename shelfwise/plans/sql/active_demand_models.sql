SELECT upc, model_id, version, trained_through_week, intercept, price_coef, change_coef FROM (
    SELECT *, row_number() OVER (PARTITION BY upc ORDER BY version DESC, model_id DESC) AS r FROM demand_models
) WHERE r = 1
