-- uses: term_occurrences, recoded_terms
SELECT o.vocabulary, o.start_term, o.category, r.label, r.slug, r.n_fired, count(*) AS n_rows
FROM term_occurrences o
JOIN recoded_terms r
  ON r.vocabulary = o.vocabulary AND r.start_term = o.start_term
 AND r.category IS NOT DISTINCT FROM o.category
GROUP BY ALL
