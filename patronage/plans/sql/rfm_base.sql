-- uses: clean_transactions
SELECT
    customer_id,
    max(max(invoice_date)) OVER () + INTERVAL 24 HOURS AS snapshot_date,
    max(invoice_date) AS last_purchase_date,
    (date_diff('second', last_purchase_date, snapshot_date) // 86400)::INTEGER AS recency,
    count(DISTINCT invoice) AS frequency,
    sum(total_price)::DOUBLE AS monetary
FROM clean_transactions
GROUP BY customer_id
