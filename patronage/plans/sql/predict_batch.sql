-- uses: validate_requests advised_histories
SELECT
    request_id, error, frequency, monetary, predicted_ltv, ltv_source, churn_probability,
    action_code, action_label
FROM validate_requests
LEFT JOIN advised_histories ON kind = 'request' AND id = request_id
