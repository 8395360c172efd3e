-- uses: forecasts
SELECT id AS customer_id, x AS repeat_count, m AS mean_value, spend AS expected_value
FROM forecasts
WHERE kind = 'customer' AND x > 0
