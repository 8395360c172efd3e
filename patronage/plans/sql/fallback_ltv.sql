-- uses: request_features
-- The value is rounded as it is written in decimals, which settles the half cents.
SELECT
    request_id,
    (1.2 * monetary * (0.6 + 0.4 * (1 - repeat_recency / greatest(age_days, 1))))
        ::VARCHAR::DECIMAL(38, 2)::DOUBLE AS fallback_ltv
FROM request_features
