-- uses: churn_features
WITH minority AS (
    SELECT * FROM churn_features QUALIFY churned = (avg(churned) OVER () <= 0.5)::INTEGER
), pairs AS (
    SELECT
        own.customer_id,
        other.customer_id AS neighbor_id,
        sqrt(
            (own.frequency - other.frequency) ** 2 + (own.monetary - other.monetary) ** 2
            + (own.predicted_ltv - other.predicted_ltv) ** 2
        ) AS distance
    FROM minority AS own JOIN minority AS other ON own.customer_id <> other.customer_id
)
SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY round(distance, 6), neighbor_id)::INTEGER
        AS position,
    neighbor_id,
    distance
FROM pairs
QUALIFY position <= 5
