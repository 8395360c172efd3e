-- uses: expected_purchases repeat_summary
SELECT
    customer_id,
    row_number() OVER (ORDER BY predicted_purchases DESC, customer_id)::INTEGER AS position,
    repeat_count, repeat_recency, age_days, predicted_purchases
FROM expected_purchases JOIN repeat_summary USING (customer_id)
QUALIFY position <= 10
