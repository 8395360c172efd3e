-- uses: rfm_measures
WITH sorted AS (
    SELECT measure, list(amount ORDER BY amount) AS amounts, unnest(range(6)) AS number
    FROM rfm_measures
    GROUP BY measure
), placed AS (
    SELECT *, number * (len(amounts) - 1) AS fifths FROM sorted
)
SELECT
    measure,
    number,
    amounts[fifths // 5 + 1]
        + (amounts[(fifths + 4) // 5 + 1] - amounts[fifths // 5 + 1]) * (fifths % 5)::TINYINT * 0.2
        AS edge
FROM placed
