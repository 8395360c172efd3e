-- uses: customer_lookup
SELECT lookup_id, customer_id, error, segment, predicted_ltv, churn_probability, action, action_code
FROM customer_lookup
