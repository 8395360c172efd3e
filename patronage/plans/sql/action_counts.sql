-- uses: action_matrix
SELECT
    action_code,
    action_label AS action,
    count(*) AS customers,
    row_number() OVER (ORDER BY count(*) DESC, action_code)::INTEGER AS position
FROM action_matrix
GROUP BY action_code, action_label
