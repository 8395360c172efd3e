-- uses: clean_transactions
WITH days AS (
    SELECT
        customer_id,
        total_price,
        invoice_date::DATE AS purchase_day,
        min(purchase_day) OVER (PARTITION BY customer_id) AS first_day,
        max(purchase_day) OVER () AS today
    FROM clean_transactions
)
SELECT
    customer_id,
    count(DISTINCT purchase_day) - 1 AS repeat_count,
    (max(purchase_day) - first_day)::INTEGER AS repeat_recency,
    (today - first_day)::INTEGER AS age_days,
    coalesce(sum(total_price) FILTER (purchase_day > first_day)::DOUBLE / repeat_count, 0)
        AS mean_value
FROM days
GROUP BY customer_id, first_day, today
