-- uses: clean_transactions
SELECT
    min(invoice_date) AS first_time,
    max(invoice_date) AS last_time,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT stock_code) AS products,
    count(DISTINCT country) AS countries,
    coalesce(sum(total_price), 0)::DOUBLE AS revenue
FROM clean_transactions
