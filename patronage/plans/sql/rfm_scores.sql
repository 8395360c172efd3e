-- uses: rfm_base rfm_measures rfm_edges
WITH scores AS (
    SELECT
        customer_id,
        5 - count(*) FILTER (measure = 'recency' AND edge < amount)::INTEGER AS r_score,
        1 + count(*) FILTER (measure = 'frequency_rank' AND edge < amount)::INTEGER AS f_score,
        1 + count(*) FILTER (measure = 'monetary' AND edge < amount)::INTEGER AS m_score
    FROM rfm_measures JOIN rfm_edges USING (measure)
    WHERE number BETWEEN 1 AND 4
    GROUP BY customer_id
)
SELECT
    customer_id, recency, frequency, monetary, r_score, f_score, m_score,
    concat(r_score, f_score, m_score) AS rfm_score
FROM rfm_base JOIN scores USING (customer_id)
