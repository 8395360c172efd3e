-- uses: forecasts
SELECT id AS customer_id, predicted_purchases FROM forecasts WHERE kind = 'customer'
