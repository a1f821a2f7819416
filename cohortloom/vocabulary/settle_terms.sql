-- uses: term_occurrences
WITH RECURSIVE
starts AS (SELECT DISTINCT vocabulary, start_term FROM term_occurrences),
terms AS (SELECT * FROM starts UNION SELECT vocabulary, label FROM term_rules),
passes AS (
    SELECT vocabulary, row_number() OVER (PARTITION BY vocabulary ORDER BY pass_no) AS step,
           list(r ORDER BY rule_id) AS rules
    FROM term_rules r
    WHERE tested = 'term'
    GROUP BY vocabulary, pass_no
),
walk AS (
    SELECT vocabulary, start_term AS source, 0::BIGINT AS step, start_term AS term FROM terms
    UNION ALL
    SELECT w.vocabulary, w.source, p.step,
           coalesce(list_filter(p.rules, lambda r: CASE
               WHEN r.match_kind = 'exact' THEN w.term = r.pattern
               ELSE regexp_matches(w.term, r.pattern) END)[1].label, w.term)
    FROM walk w JOIN passes p ON p.vocabulary = w.vocabulary AND p.step = w.step + 1
),
recoded AS (SELECT vocabulary, source, arg_max(term, step) AS target FROM walk GROUP BY ALL),
paths AS (
    SELECT vocabulary, start_term, []::VARCHAR[] AS visited, start_term AS term FROM starts
    UNION ALL
    SELECT p.vocabulary, p.start_term, list_append(p.visited, p.term), r.target
    FROM paths p JOIN recoded r ON r.vocabulary = p.vocabulary AND r.source = p.term
    WHERE NOT list_contains(p.visited, p.term)
)
SELECT vocabulary, start_term, term AS settled_term,
       (list_position(visited, term) - 1)::INTEGER AS rounds,
       (len(visited) - list_position(visited, term) + 1)::INTEGER AS cycle_length
FROM paths
WHERE list_contains(visited, term)
