-- uses: clean_transactions
SELECT
    description,
    sum(total_price)::DOUBLE AS revenue,
    row_number() OVER (ORDER BY sum(total_price) DESC, description)::INTEGER AS position
FROM clean_transactions
WHERE description IS NOT NULL
GROUP BY description
QUALIFY position <= 10
