-- uses: purchase_histories
-- The textbook series, term by term. It needs a current model with a + b > 1 and a <> 1.
WITH expected AS (
    SELECT
        *,
        list_transform(
            list_transform([30, 60, 90], lambda days: days / (alpha + age + days)),
            lambda z: (a + b + x - 1) / (a - 1) * (1 - list_sum(list_transform(
                range(ceil((3 * x * z + 50) / (1 - z))::BIGINT),
                lambda n: exp(
                    lgamma(r + x + n) - lgamma(r + x) + lgamma(b + x + n) - lgamma(b + x)
                    - lgamma(a + b + x - 1 + n) + lgamma(a + b + x - 1) - lgamma(n + 1)
                    + n * ln(z) + (r + x) * ln(1 - z)
                )
            ))) / (1 + if(x > 0, a / (b + x - 1) * ((alpha + age) / (alpha + tx)) ** (r + x), 0))
        ) AS purchases,
        p * (v + x * m) / nullif(p * x + q - 1, 0) AS spend
    FROM purchase_histories, (SELECT * FROM ltv_models ORDER BY model_id DESC LIMIT 1)
)
SELECT
    kind, id, frequency, monetary, x, m, spend,
    purchases[3] AS predicted_purchases,
    spend * (
        purchases[1] / 1.01 + (purchases[2] - purchases[1]) / 1.01 ** 2
        + (purchases[3] - purchases[2]) / 1.01 ** 3
    ) AS discounted,
    CASE WHEN x > 0 AND isfinite(discounted) THEN discounted END AS model_value,
    1.2 * monetary * (0.6 + 0.4 * (1 - tx / greatest(age, 1))) AS estimate
FROM expected
