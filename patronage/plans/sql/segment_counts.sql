-- uses: label_clusters
SELECT
    segment,
    sum(customers)::BIGINT AS customers,
    row_number() OVER (ORDER BY sum(customers) DESC, segment)::INTEGER AS position
FROM label_clusters
GROUP BY segment
