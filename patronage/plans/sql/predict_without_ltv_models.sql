-- uses: validate_requests request_features fallback_ltv tree_leaves customer_lifetime_value
WITH scored AS (
    SELECT
        request_id, frequency, monetary,
        rounded.fallback_ltv AS predicted_ltv,
        'fallback' AS ltv_source,
        1 / (1 + exp(-sum(leaf_value ORDER BY tree_id))) AS churn_probability
    FROM request_features
    JOIN fallback_ltv AS rounded USING (request_id)
    JOIN tree_leaves
        ON frequency >= low[1] AND frequency < high[1]
        AND monetary >= low[2] AND monetary < high[2]
        AND rounded.fallback_ltv >= low[3] AND rounded.fallback_ltv < high[3]
    GROUP BY ALL
), placed AS (
    SELECT
        *,
        1 + (churn_probability > 0.5)::INTEGER + 2 * (predicted_ltv > middle)::INTEGER AS quadrant
    FROM scored, (SELECT median(predicted_ltv) AS middle FROM customer_lifetime_value)
)
SELECT
    * EXCLUDE (middle, quadrant),
    ['monitor', 'let_go', 'nurture', 'retain'][quadrant] AS action_code,
    ['🔵 Monitor', '⚪ Let Go', '🟢 Nurture', '🔴 Retain Immediately'][quadrant] AS action_label
FROM validate_requests LEFT JOIN placed USING (request_id)
