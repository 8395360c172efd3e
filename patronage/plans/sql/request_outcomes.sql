-- uses: rate_limit predict_batch
SELECT
    minute_start::DATE AS request_day,
    if(allowed, coalesce(error, action_code), 'rate_limited') AS outcome,
    count(*) AS requests,
    count(DISTINCT client_address) + max((client_address IS NULL)::INTEGER) AS callers
FROM rate_limit JOIN predict_batch USING (request_id)
GROUP BY ALL
