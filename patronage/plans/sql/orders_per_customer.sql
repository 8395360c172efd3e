-- uses: clean_transactions
SELECT customer_id, count(DISTINCT invoice) AS orders FROM clean_transactions GROUP BY customer_id
