-- uses: clean_transactions
WITH months AS (
    SELECT last_day(unnest(
        generate_series(date_trunc('month', min(invoice_date)), max(invoice_date), INTERVAL 1 MONTH)
    )) AS month_end
    FROM clean_transactions
)
SELECT month_end, coalesce(sum(total_price), 0)::DOUBLE AS revenue
FROM months LEFT JOIN clean_transactions ON last_day(invoice_date) = month_end
GROUP BY month_end
