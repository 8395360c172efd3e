-- uses: forecasts tree_leaves fallback_ltv
WITH valued AS (
    SELECT
        kind, id, frequency, monetary,
        coalesce(model_value, rounded.fallback_ltv, if(kind = 'live', estimate, 0))
            AS predicted_ltv,
        if(model_value IS NULL, 'fallback', 'model') AS ltv_source
    FROM forecasts LEFT JOIN fallback_ltv AS rounded ON request_id = if(kind = 'request', id, NULL)
)
SELECT
    kind, id, frequency, monetary, predicted_ltv, ltv_source,
    sum(leaf_value ORDER BY tree_id) AS margin,
    1 / (1 + exp(-margin)) AS churn_probability
FROM valued
JOIN tree_leaves
    ON frequency >= low[1] AND frequency < high[1]
    AND monetary >= low[2] AND monetary < high[2]
    AND predicted_ltv >= low[3] AND predicted_ltv < high[3]
GROUP BY kind, id, frequency, monetary, predicted_ltv, ltv_source
