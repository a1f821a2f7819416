-- uses: term_dictionary, recode_steps
WITH hits AS (
    SELECT d.start_term, d.n_rows, s.matched[1] AS fired_id, unnest(s.matched) AS rule_id
    FROM term_dictionary d
    JOIN recode_steps s
      ON NOT s.whole_words AND s.vocabulary = d.vocabulary AND s.start_term = d.start_term
     AND s.category IS NOT DISTINCT FROM d.category
)
SELECT rule_id, vocabulary, pass_no,
       coalesce(sum(n_rows) FILTER (rule_id = fired_id), 0)::BIGINT AS n_fired,
       count(DISTINCT start_term) FILTER (rule_id = fired_id) AS n_terms,
       coalesce(sum(n_rows) FILTER (rule_id <> fired_id), 0)::BIGINT AS n_shadowed
FROM term_rules LEFT JOIN hits USING (rule_id)
GROUP BY rule_id, vocabulary, pass_no
