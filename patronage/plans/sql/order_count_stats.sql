-- uses: orders_per_customer
SELECT
    median(orders)::DOUBLE AS median_orders,
    count(*) FILTER (orders = 1) AS one_order_customers,
    count(*) AS customers
FROM orders_per_customer
