-- uses: repeat_summary rfm_base request_features
-- The three kinds of history that are valued: customers, requests, and customers as requests.
SELECT
    'customer' AS kind, customer_id AS id, frequency, monetary,
    repeat_count AS x, repeat_recency AS tx, age_days AS age, mean_value AS m
FROM repeat_summary JOIN rfm_base USING (customer_id)
UNION ALL
SELECT 'request', * FROM request_features
UNION ALL
SELECT
    'live', customer_id, frequency, monetary,
    frequency - 1, repeat_recency, age_days, monetary / frequency
FROM repeat_summary JOIN rfm_base USING (customer_id)
WHERE frequency > 0
