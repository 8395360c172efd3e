-- uses: customer_lifetime_value repeat_summary
SELECT
    customer_id,
    row_number() OVER (ORDER BY predicted_ltv DESC, customer_id)::INTEGER AS position,
    predicted_ltv
FROM customer_lifetime_value JOIN repeat_summary USING (customer_id)
WHERE repeat_count > 0
QUALIFY position <= 10
