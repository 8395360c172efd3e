-- uses: rfm_base
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank
FROM rfm_base
