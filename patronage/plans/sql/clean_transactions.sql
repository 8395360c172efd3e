-- uses: distinct_sales
SELECT
    invoice, stock_code, description, units AS quantity, invoice_time AS invoice_date, price,
    customer_id, country, (units::DECIMAL(20, 3) * price)::DECIMAL(31, 5) AS total_price
FROM distinct_sales
WHERE invoice_time IS NOT NULL
