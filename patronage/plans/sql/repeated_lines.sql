-- uses: distinct_sales
SELECT
    invoice, stock_code, description, units AS quantity, invoice_date, price, customer_id, country,
    copies, first_export_day, last_export_day,
    (copies - 1) * units::DOUBLE * price::DOUBLE AS surplus_value
FROM distinct_sales
WHERE copies > 1
