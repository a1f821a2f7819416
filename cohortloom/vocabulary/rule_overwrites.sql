-- uses: term_occurrences, recode_steps
WITH neighbours AS (
    SELECT vocabulary, start_term, category,
           lag(matched[1]) OVER firings AS earlier_rule_id, matched[1] AS later_rule_id,
           lag(term) OVER firings AS earlier_label, term AS later_label
    FROM recode_steps
    WHERE NOT whole_words AND len(matched) > 0
    WINDOW firings AS (PARTITION BY vocabulary, start_term, category ORDER BY step)
)
SELECT earlier_rule_id, later_rule_id, n.vocabulary, earlier_label, later_label,
       count(*) AS n_rows, count(DISTINCT usubjid) AS n_subjects
FROM neighbours n
JOIN term_occurrences o
  ON o.vocabulary = n.vocabulary AND o.start_term = n.start_term
 AND o.category IS NOT DISTINCT FROM n.category
WHERE earlier_label <> later_label
GROUP BY ALL
