-- uses: rfm_base
SELECT
    customer_id,
    coalesce((recency - avg(recency) OVER ()) / nullif(stddev_pop(recency) OVER (), 0), 0)
        AS recency_z,
    coalesce((frequency - avg(frequency) OVER ()) / nullif(stddev_pop(frequency) OVER (), 0), 0)
        AS frequency_z,
    coalesce((monetary - avg(monetary) OVER ()) / nullif(stddev_pop(monetary) OVER (), 0), 0)
        AS monetary_z
FROM rfm_base
