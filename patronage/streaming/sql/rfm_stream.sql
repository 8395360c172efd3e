-- uses: rfm_base churn_label
SELECT customer_id, last_purchase_date, recency, frequency, monetary, churned
FROM rfm_base JOIN churn_label USING (customer_id, last_purchase_date)
