-- uses: rfm_base
SELECT
    customer_id,
    last_purchase_date,
    recency - 1 AS idle_days,
    (idle_days > 90)::INTEGER AS churned
FROM rfm_base
