-- uses: rfm_measures rfm_edges
SELECT
    measure,
    high.number::INTEGER AS bin,
    low.edge::DOUBLE AS lower_edge,
    high.edge::DOUBLE AS upper_edge,
    count(*) FILTER ((amount > low.edge OR high.number = 1) AND amount <= high.edge) AS customers,
    low.edge = high.edge AS repeated_edge
FROM rfm_edges AS low JOIN rfm_edges AS high USING (measure) JOIN rfm_measures USING (measure)
WHERE high.number = low.number + 1
GROUP BY ALL
