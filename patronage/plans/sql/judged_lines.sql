-- Every raw line with its parsed values and the first check that it fails.
SELECT
    *,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(trim(quantity) AS DECIMAL(12, 3)) END AS units,
    CASE WHEN regexp_full_match(invoice_date, '\d\d?/\d\d?/\d\d \d\d?:\d\d')
        THEN try_strptime(regexp_replace(invoice_date, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
    END AS invoice_time,
    CASE
        WHEN customer_id IS NULL THEN 'customer'
        WHEN units IS NULL OR units <= 0 THEN 'quantity'
        WHEN price IS NULL OR price <= 0 THEN 'price'
        WHEN upper(stock_code) IN (
            'POST', 'DOT', 'M', 'D', 'C2', 'S', 'BANK CHARGES', 'AMAZONFEE', 'CRUK', 'PADS'
        ) THEN 'junk_code'
        WHEN starts_with(stock_code, 'gift_') THEN 'gift_prefix'
        WHEN invoice_time IS NULL THEN 'date'
    END AS reason
FROM invoice_lines
