-- The label and slug of each start term and category.
-- uses: recode_steps
WITH labelled AS (
    SELECT vocabulary, start_term, category,
           last(term ORDER BY step) FILTER (NOT whole_words) AS label,
           last(term ORDER BY step) FILTER (whole_words) AS whole_word_label,
           (count(matched[1]) FILTER (NOT whole_words))::INTEGER AS n_fired
    FROM recode_steps
    GROUP BY ALL
),
plain AS (
    SELECT *, replace(regexp_replace(
               lower(regexp_replace(strip_accents(label), '[^\x00-\x7F]', '', 'g')),
               '\s*\([^)]*\)', '', 'g'), ' - ', '_') AS text
    FROM labelled
)
SELECT * EXCLUDE (text),
       translate(replace(if(vocabulary = 'IN', replace(text, '-', '_'), text), ' / ', '_'),
                 '/ ', '__') AS slug
FROM plain
