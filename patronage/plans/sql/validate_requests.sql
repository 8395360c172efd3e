-- uses: checked_requests
SELECT request_id, error FROM checked_requests
