-- uses: checked_requests
SELECT
    request_id,
    client_address,
    date_trunc('minute', received) AS minute_start,
    row_number() OVER (PARTITION BY client_address, minute_start ORDER BY received, request_id)
        AS position,
    position <= 10 AS allowed
FROM checked_requests
