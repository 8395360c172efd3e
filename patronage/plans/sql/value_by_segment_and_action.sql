-- uses: rescore_decision_matrix
SELECT
    segment,
    action_code,
    count(*) AS customers,
    sum(monetary) AS past_revenue,
    sum(predicted_ltv) AS predicted_revenue,
    100 * avg(churn_probability) AS mean_risk_percent
FROM rescore_decision_matrix
GROUP BY segment, action_code
