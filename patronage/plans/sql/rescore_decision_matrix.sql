-- uses: rfm_scores assign_centers label_clusters churn_label action_matrix
SELECT
    rfm_scores.*, cluster_id, segment, predicted_ltv, last_purchase_date, churned,
    churn_probability, action_code, action_label, action_label AS action
FROM rfm_scores
JOIN assign_centers USING (customer_id)
JOIN label_clusters USING (cluster_id)
JOIN churn_label USING (customer_id)
JOIN action_matrix USING (customer_id)
