-- Each request once, with its parsed dates and the first rule that it breaks.
SELECT DISTINCT
    request_id, client_address, total_orders, total_spent,
    make_timestamp(epoch_us(received_at)) AS received,
    CASE WHEN regexp_full_match(first_purchase_date, '\d{4}-\d\d?-\d\d?')
        AND first_purchase_date >= '0001'
        THEN try_cast(first_purchase_date AS DATE) END AS first_day,
    CASE WHEN regexp_full_match(last_purchase_date, '\d{4}-\d\d?-\d\d?')
        AND last_purchase_date >= '0001'
        THEN try_cast(last_purchase_date AS DATE) END AS last_day,
    CASE
        WHEN first_purchase_date IS NULL OR last_purchase_date IS NULL OR total_orders IS NULL
            OR total_spent IS NULL OR NOT isfinite(total_spent) THEN 'invalid request'
        WHEN first_day IS NULL OR last_day IS NULL THEN 'Dates must be in YYYY-MM-DD format'
        WHEN last_day < first_day THEN 'last_purchase_date cannot be before first_purchase_date'
        WHEN last_day > received::DATE THEN 'last_purchase_date cannot be in the future'
        WHEN total_orders <= 0 THEN 'total_orders must be greater than 0'
        WHEN total_spent < 0 THEN 'total_spent cannot be negative'
    END AS error
FROM score_requests
