WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS sequence
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY place + 19 <= n
), repeats AS (
    SELECT doc_id, place
    FROM windows
    QUALIFY row_number() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), ''))
        AS kept_sha256
FROM (SELECT doc_id FROM documents)
LEFT JOIN words USING (doc_id)
LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
