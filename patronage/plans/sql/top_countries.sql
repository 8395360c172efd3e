-- uses: clean_transactions
SELECT
    country,
    sum(total_price)::DOUBLE AS revenue,
    row_number() OVER (ORDER BY sum(total_price) DESC, country)::INTEGER AS position
FROM clean_transactions
WHERE country IS NOT NULL
GROUP BY country
QUALIFY position <= 10
