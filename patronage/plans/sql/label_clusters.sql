-- uses: rfm_base assign_centers
WITH clusters AS (
    SELECT
        cluster_id,
        count(*) AS customers,
        avg(recency) AS mean_recency,
        avg(frequency) AS mean_frequency,
        avg(monetary::DECIMAL(30, 5)) AS mean_monetary
    FROM rfm_base JOIN assign_centers USING (customer_id)
    GROUP BY cluster_id
), scored AS (
    SELECT
        own.*,
        0.5 + sum(
            1 + sign(own.mean_frequency - other.mean_frequency)
            + sign(own.mean_monetary - other.mean_monetary)
            - sign(own.mean_recency - other.mean_recency)
        ) / 2 AS rank_score
    FROM clusters AS own, clusters AS other
    GROUP BY ALL
)
SELECT
    *,
    coalesce(
        ['Champions', 'Loyal Customers', 'At Risk', 'Hibernating']
            [row_number() OVER (ORDER BY rank_score DESC, cluster_id)],
        'Unclassified'
    ) AS segment
FROM scored
