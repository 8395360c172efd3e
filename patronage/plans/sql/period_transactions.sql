-- uses: clean_transactions
SELECT customer_id, invoice_date::DATE AS purchase_day, sum(total_price)::DOUBLE AS day_value
FROM clean_transactions
GROUP BY ALL
