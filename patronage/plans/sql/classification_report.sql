-- uses: score_churn churn_label
WITH classes AS (
    SELECT
        class::VARCHAR AS entry,
        count(*) FILTER (churned = class AND predicted = class) AS hits,
        count(*) FILTER (churned = class) AS support,
        hits / greatest(count(*) FILTER (predicted = class), 1) AS precision,
        hits / greatest(support, 1) AS recall,
        if(hits > 0, 2 * precision * recall / (precision + recall), 0) AS f1
    FROM range(2) AS labels (class)
    LEFT JOIN (
        SELECT churned, (churn_probability > 0.5)::INTEGER AS predicted
        FROM score_churn JOIN churn_label USING (customer_id)
    ) ON TRUE
    GROUP BY class
), weighted AS (
    SELECT *, support / greatest(sum(support) OVER (), 1) AS weight FROM classes
)
SELECT entry, precision, recall, f1, support FROM classes
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT
    'weighted avg', sum(weight * precision), sum(weight * recall), sum(weight * f1),
    sum(support)::BIGINT
FROM weighted
UNION ALL
SELECT
    'accuracy', sum(hits) / greatest(sum(support), 1) AS accuracy, accuracy, accuracy,
    sum(support)::BIGINT
FROM classes
