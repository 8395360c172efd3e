-- uses: checked_requests
SELECT
    request_id,
    total_orders AS frequency,
    total_spent AS monetary,
    total_orders - 1 AS repeat_count,
    (last_day - first_day)::INTEGER AS repeat_recency,
    (received::DATE - first_day)::INTEGER AS age_days,
    total_spent / total_orders AS mean_value
FROM checked_requests
WHERE error IS NULL
