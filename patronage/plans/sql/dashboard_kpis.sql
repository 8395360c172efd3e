-- uses: rescore_decision_matrix retain_list
SELECT
    scope,
    (SELECT count(*) FROM rescore_decision_matrix) AS total_customers,
    count(customer_id) AS retain_count,
    coalesce(sum(predicted_ltv), 0) AS revenue_at_risk,
    coalesce(100 * avg(churn_probability), 0) AS mean_risk_percent,
    CASE
        WHEN mean_risk_percent >= 66 THEN 'high'
        WHEN mean_risk_percent >= 33 THEN 'medium'
        ELSE 'low'
    END AS risk_tier
FROM (VALUES ('top20'), ('all')) AS scopes (scope)
LEFT JOIN (
    SELECT 'top20' AS scope, * FROM retain_list
    UNION ALL BY NAME
    SELECT 'all' AS scope, * FROM rescore_decision_matrix WHERE action_code = 'retain'
) USING (scope)
GROUP BY scope
