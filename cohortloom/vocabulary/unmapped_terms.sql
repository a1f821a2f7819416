-- uses: unknown_terms
SELECT vocabulary,
       row_number() OVER (PARTITION BY vocabulary ORDER BY n_rows DESC, start_term)::INTEGER
           AS place,
       start_term, n_rows, n_subjects, n_studies
FROM unknown_terms
QUALIFY place <= 100
