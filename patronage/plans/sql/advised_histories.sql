-- uses: scored_histories
SELECT
    *,
    median(predicted_ltv) FILTER (kind = 'customer') OVER () AS ltv_median,
    1 + (churn_probability > 0.5)::INTEGER + 2 * (predicted_ltv > ltv_median)::INTEGER AS quadrant,
    ['monitor', 'let_go', 'nurture', 'retain'][quadrant] AS action_code,
    ['🔵 Monitor', '⚪ Let Go', '🟢 Nurture', '🔴 Retain Immediately'][quadrant] AS action_label
FROM scored_histories
