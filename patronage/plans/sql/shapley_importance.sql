-- uses: shapley_values
SELECT
    replace(name, '_effect', '') AS feature,
    avg(abs(effect)) AS importance,
    row_number() OVER (ORDER BY importance DESC, name)::INTEGER AS position
FROM shapley_values
UNPIVOT (effect FOR name IN (frequency_effect, monetary_effect, predicted_ltv_effect))
GROUP BY name
