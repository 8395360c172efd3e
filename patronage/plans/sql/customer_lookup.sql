-- uses: rescore_decision_matrix
SELECT
    asked.*,
    CASE WHEN matrix.customer_id IS NULL THEN 'Customer not found' END AS error,
    matrix.* EXCLUDE (customer_id)
FROM (SELECT DISTINCT lookup_id, customer_id FROM lookup_requests) AS asked
LEFT JOIN rescore_decision_matrix AS matrix ON matrix.customer_id = asked.customer_id
