-- uses: advised_histories
SELECT
    id AS customer_id, predicted_ltv, churn_probability, ltv_median,
    if(predicted_ltv > ltv_median, 'High LTV', 'Low LTV') AS ltv_segment,
    if(churn_probability > 0.5, 'High Risk', 'Low Risk') AS churn_segment,
    action_code, action_label
FROM advised_histories
WHERE kind = 'customer'
