-- uses: basic_facts monthly_revenue top_products top_countries order_count_histogram order_count_stats
SELECT * FROM (
    SELECT
        'facts' AS section,
        unnest(['first_time', 'last_time', 'customers', 'products', 'countries', 'revenue'])
            AS item,
        unnest([epoch(first_time), epoch(last_time), customers, products, countries, revenue])
            AS value
    FROM basic_facts
    UNION ALL SELECT 'month', month_end::VARCHAR, revenue FROM monthly_revenue
    UNION ALL SELECT 'product', description, revenue FROM top_products
    UNION ALL SELECT 'country', country, revenue FROM top_countries
    UNION ALL SELECT 'histogram', bin::VARCHAR, customers FROM order_count_histogram
    UNION ALL SELECT
        'orders',
        unnest(['median_orders', 'one_order_customers', 'customers']),
        unnest([median_orders, one_order_customers, customers])
    FROM order_count_stats
)
WHERE value IS NOT NULL
