-- uses: rescore_decision_matrix
SELECT
    customer_id,
    row_number() OVER (ORDER BY predicted_ltv DESC, customer_id)::INTEGER AS position,
    frequency, monetary, predicted_ltv, churn_probability, segment, action, action_code
FROM rescore_decision_matrix
WHERE contains(action, 'Retain')
QUALIFY position <= 20
