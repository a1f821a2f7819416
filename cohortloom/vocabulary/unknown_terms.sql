-- The start terms that are no label and match no rule that tests the term.
-- uses: term_occurrences
WITH terms AS (
    SELECT vocabulary, start_term, count(*) AS n_rows,
           count(DISTINCT usubjid) AS n_subjects, count(DISTINCT studyid) AS n_studies
    FROM term_occurrences
    WHERE start_term <> ''
    GROUP BY ALL
)
SELECT * FROM terms t
WHERE NOT EXISTS (
    SELECT 1 FROM term_rules r
    WHERE r.vocabulary = t.vocabulary
      AND (r.label = t.start_term OR r.tested = 'term' AND CASE
          WHEN r.match_kind = 'exact' THEN t.start_term = r.pattern
          ELSE regexp_matches(t.start_term, r.pattern) END)
)
