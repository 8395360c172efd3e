-- uses: churn_features tree_leaves
-- A leaf's worth is a product of one factor per feature: whether the customer is in its range if
-- the feature is known (f, m, v), and otherwise the share of the training weight (sf, sm, sv).
WITH factors AS (
    SELECT
        customer_id, leaf_value, shares[1] AS sf, shares[2] AS sm, shares[3] AS sv,
        (frequency >= low[1] AND frequency < high[1])::DOUBLE AS f,
        (monetary >= low[2] AND monetary < high[2])::DOUBLE AS m,
        (predicted_ltv >= low[3] AND predicted_ltv < high[3])::DOUBLE AS v
    FROM churn_features, tree_leaves
)
SELECT
    customer_id,
    sum(leaf_value * sf * sm * sv) AS base_value,
    sum(leaf_value * (f - sf) * (2 * sm * sv + m * sv + sm * v + 2 * m * v) / 6)
        AS frequency_effect,
    sum(leaf_value * (m - sm) * (2 * sf * sv + f * sv + sf * v + 2 * f * v) / 6)
        AS monetary_effect,
    sum(leaf_value * (v - sv) * (2 * sf * sm + f * sm + sf * m + 2 * f * m) / 6)
        AS predicted_ltv_effect
FROM factors
GROUP BY customer_id
