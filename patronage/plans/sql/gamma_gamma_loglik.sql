-- uses: repeat_summary
WITH terms AS (
    SELECT
        model_id,
        p * repeat_count AS px,
        lgamma(px + q) - lgamma(px) - lgamma(q) + q * ln(v) + (px - 1) * ln(mean_value)
            + px * ln(repeat_count) - (px + q) * ln(repeat_count * mean_value + v) AS loglik
    FROM repeat_summary, ltv_models
    WHERE repeat_count > 0
)
SELECT
    model_id,
    count(loglik) AS customers,
    avg(loglik) AS mean_loglik,
    0.01 * (p * p + q * q + v * v) - avg(loglik) AS objective
FROM ltv_models LEFT JOIN terms USING (model_id)
GROUP BY model_id, p, q, v
