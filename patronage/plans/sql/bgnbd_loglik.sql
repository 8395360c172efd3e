-- uses: repeat_summary
WITH terms AS (
    SELECT
        model_id,
        repeat_count AS x,
        lgamma(r + x) - lgamma(r) + r * ln(alpha)
            + lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x) AS shared,
        -(r + x) * ln(alpha + age_days) AS active,
        CASE WHEN x > 0 THEN ln(a / (b + x - 1)) - (r + x) * ln(alpha + repeat_recency)
            ELSE '-infinity'::DOUBLE END AS gone,
        shared + greatest(active, gone) + ln(1 + exp(-abs(active - gone))) AS loglik
    FROM repeat_summary, ltv_models
)
SELECT
    model_id,
    count(loglik) AS customers,
    avg(loglik) AS mean_loglik,
    0.5 * (r * r + alpha * alpha + a * a + b * b) - avg(loglik) AS objective
FROM ltv_models LEFT JOIN terms USING (model_id)
GROUP BY model_id, r, alpha, a, b
