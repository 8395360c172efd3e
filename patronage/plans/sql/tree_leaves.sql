-- For each leaf and each of the three features: the range that leads to the leaf, and the share of
-- the training weight that the splits on that feature send towards it.
WITH RECURSIVE paths AS (
    SELECT
        node_id,
        ['-infinity', '-infinity', '-infinity']::DOUBLE[] AS low,
        ['infinity', 'infinity', 'infinity']::DOUBLE[] AS high,
        [1, 1, 1]::DOUBLE[] AS shares
    FROM churn_trees
    WHERE node_depth = 0
    UNION ALL
    SELECT
        child_id,
        list_transform(low, lambda x, i: if(i = axis AND NOT below, greatest(x, threshold), x)),
        list_transform(high, lambda x, i: if(i = axis AND below, least(x, threshold), x)),
        list_transform(shares, lambda x, i: if(i = axis, x * weight, x))
    FROM paths
    JOIN (
        SELECT
            parent.node_id,
            parent.threshold,
            child.node_id AS child_id,
            child.node_id = parent.yes_id AS below,
            child.cover / parent.cover AS weight,
            list_position(['frequency', 'monetary', 'predicted_ltv'], parent.feature) AS axis
        FROM churn_trees AS parent
        JOIN churn_trees AS child ON child.node_id IN (parent.yes_id, parent.no_id)
        WHERE parent.feature <> 'leaf'
    ) USING (node_id)
)
SELECT tree_id, leaf_value, low, high, shares
FROM paths JOIN churn_trees USING (node_id)
WHERE feature = 'leaf'
