-- uses: advised_histories
SELECT
    id AS customer_id,
    matrix.predicted_ltv AS matrix_ltv,
    live.predicted_ltv AS live_ltv,
    matrix.action_code AS matrix_action,
    live.action_code AS live_action,
    matrix.action_code = live.action_code AS same_action
FROM advised_histories AS matrix JOIN advised_histories AS live USING (id)
WHERE matrix.kind = 'customer' AND live.kind = 'live'
