-- uses: rfm_base frequency_rank
SELECT
    customer_id,
    unnest(['recency', 'frequency_rank', 'monetary']) AS measure,
    unnest([recency, ranks.frequency_rank, monetary])::DECIMAL(30, 5) AS amount
FROM rfm_base JOIN frequency_rank AS ranks USING (customer_id)
