-- uses: score_churn churn_label
WITH ranks AS (
    SELECT churned, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM score_churn JOIN churn_label USING (customer_id)
    WINDOW rising AS (ORDER BY churn_probability)
)
SELECT
    count(*) FILTER (churned = 1) AS positives,
    count(*) FILTER (churned = 0) AS negatives,
    (sum(churned * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS roc_auc
FROM ranks
