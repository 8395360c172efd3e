-- uses: rfm_base customer_lifetime_value churn_label
SELECT customer_id, frequency, monetary, predicted_ltv, churned
FROM rfm_base JOIN customer_lifetime_value USING (customer_id) JOIN churn_label USING (customer_id)
