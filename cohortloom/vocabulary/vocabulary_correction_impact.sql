-- uses: term_occurrences, recoded_terms
SELECT o.vocabulary, r.label AS label_before, r.whole_word_label AS label_after,
       count(*) AS n_rows, count(DISTINCT usubjid) AS n_subjects,
       count(DISTINCT o.start_term) AS n_terms
FROM term_occurrences o
JOIN recoded_terms r
  ON r.vocabulary = o.vocabulary AND r.start_term = o.start_term
 AND r.category IS NOT DISTINCT FROM o.category
WHERE r.label <> r.whole_word_label
GROUP BY ALL
