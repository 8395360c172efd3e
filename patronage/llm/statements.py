"""DuckDB SQL reference implementation of the contamination query, used in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 13) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size,
        unnest([
            array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
        ]) AS phrase
    FROM items WHERE size > 0
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, list(word) OVER onward AS ahead
    FROM places
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + size)) AS hit
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS length FROM phrases)
    JOIN windows ON size = length AND phrase = array_to_string(ahead[1:length], ' ')
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item) AS met,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(met, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
