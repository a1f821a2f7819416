-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per character.
-- uses: unknown_terms
WITH known AS (
    SELECT vocabulary, label AS suggestion FROM term_rules
    UNION
    SELECT vocabulary, pattern FROM term_rules WHERE tested = 'term' AND match_kind = 'exact'
),
pairs AS (
    SELECT *, list_distinct(string_split(start_term || suggestion, '')) AS signs
    FROM unknown_terms JOIN known USING (vocabulary)
    WHERE length(start_term) >= 5 AND abs(length(start_term) - length(suggestion)) <= 2
),
measured AS (
    SELECT vocabulary, start_term, suggestion,
           levenshtein(
               array_to_string([chr(list_position(signs, c)) FOR c IN split(start_term, '')], ''),
               array_to_string([chr(list_position(signs, c)) FOR c IN split(suggestion, '')], '')
           )::INTEGER AS edits,
           n_rows
    FROM pairs
)
SELECT * FROM measured
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY vocabulary, start_term ORDER BY edits, suggestion) = 1
