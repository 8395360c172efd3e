-- uses: judged_lines
SELECT
    invoice, stock_code, description, units, invoice_date, invoice_time,
    price, customer_id, country,
    count(*) AS copies, min(export_day) AS first_export_day, max(export_day) AS last_export_day
FROM judged_lines
WHERE reason IS NULL OR reason = 'date'
GROUP BY ALL
