-- uses: scored_histories
SELECT id AS customer_id, margin, churn_probability FROM scored_histories WHERE kind = 'customer'
