-- uses: orders_per_customer
WITH bins AS (
    SELECT
        unnest(range(50))::INTEGER AS bin,
        CASE WHEN min(orders) = max(orders) THEN 0.5 ELSE 0 END AS padding,
        min(orders) - padding AS low,
        max(orders) - min(orders) + 2 * padding AS width
    FROM orders_per_customer
    HAVING count(*) > 0
)
SELECT
    bin,
    low + bin * width / 50 AS lower_edge,
    low + (bin + 1) * width / 50 AS upper_edge,
    count(customer_id) AS customers
FROM bins
LEFT JOIN orders_per_customer
    ON 50 * (orders - low) >= bin * width AND (50 * (orders - low) < (bin + 1) * width OR bin = 49)
GROUP BY ALL
