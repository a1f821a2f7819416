WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[p:p + size - 1], ' ') FOR p IN range(1, len(words) - size + 2)])
            AS sequence
    FROM texts, sizes
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.id, unnest(range(d.place, d.place + d.size)) AS place, CAST(b.id AS VARCHAR) AS item
    FROM windows d JOIN windows b USING (sequence)
    WHERE b.is_item AND NOT d.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (id)
GROUP BY id, n_words
