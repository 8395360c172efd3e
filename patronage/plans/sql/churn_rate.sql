-- uses: churn_label
SELECT
    count(*) AS customers,
    count(*) FILTER (churned = 1) AS churned_customers,
    count(*) FILTER (churned = 0) AS active_customers,
    100 * avg(churned) AS churn_percent
FROM churn_label
