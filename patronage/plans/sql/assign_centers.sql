-- uses: rfm_base
SELECT
    customer_id,
    cluster_id,
    ((recency - recency_center) / recency_scale) ** 2
        + ((frequency - frequency_center) / frequency_scale) ** 2
        + ((monetary - monetary_center) / monetary_scale) ** 2 AS squared_distance,
    CASE cluster_id
        WHEN 0 THEN 'At Risk' WHEN 1 THEN 'Hibernating'
        WHEN 2 THEN 'Champions' WHEN 3 THEN 'Loyal Customers'
    END AS fixed_label
FROM rfm_base, segment_centers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY squared_distance, cluster_id) = 1
