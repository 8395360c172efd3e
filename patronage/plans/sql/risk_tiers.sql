-- uses: score_churn
SELECT
    customer_id,
    100 * churn_probability AS risk_percent,
    CASE WHEN risk_percent >= 66 THEN 'high' WHEN risk_percent >= 33 THEN 'medium' ELSE 'low' END
        AS risk_tier
FROM score_churn
