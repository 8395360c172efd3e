-- uses: judged_lines distinct_sales
WITH steps AS (
    SELECT
        step,
        step_name,
        CASE step_name
            WHEN 'duplicate' THEN (SELECT coalesce(sum(copies - 1), 0) FROM distinct_sales)
            WHEN 'date' THEN (SELECT count(*) FROM distinct_sales WHERE invoice_time IS NULL)
            ELSE (SELECT count(*) FROM judged_lines WHERE reason = step_name)
        END::BIGINT AS rows_dropped
    FROM (
        VALUES (0, 'raw'), (1, 'customer'), (2, 'quantity'), (3, 'price'), (4, 'junk_code'),
            (5, 'gift_prefix'), (6, 'duplicate'), (7, 'date')
    ) AS named (step, step_name)
)
SELECT
    step,
    step_name,
    ((SELECT count(*) FROM judged_lines) - sum(rows_dropped) OVER (ORDER BY step))::BIGINT
        AS rows_left,
    rows_dropped
FROM steps
