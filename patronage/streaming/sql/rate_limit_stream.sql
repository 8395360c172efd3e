-- uses: rate_limit
SELECT client_address, minute_start, count(*) AS requests, count(*) FILTER (NOT allowed) AS refused
FROM rate_limit
GROUP BY client_address, minute_start
HAVING refused > 0
