-- uses: forecasts
SELECT id AS customer_id, coalesce(model_value, 0) AS predicted_ltv
FROM forecasts
WHERE kind = 'customer'
