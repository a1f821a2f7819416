-- Each start term and category after each pass, with the rules that matched in that pass.
-- Everything is recoded twice: by the rules as written, and with short patterns as whole words.
-- uses: term_occurrences
WITH RECURSIVE
starts AS (
    SELECT vocabulary, start_term, category FROM term_occurrences
    UNION SELECT 'SA', NULL, sacat FROM symptom_history
    UNION SELECT 'IN', NULL, incat FROM interventions
    UNION SELECT 'SA', CASE WHEN samodify = '' THEN saterm ELSE samodify END, saterm
          FROM symptom_history WHERE saterm = 'CLINICALLY-DIAGNOSED COVID-19'
),
variants AS (SELECT unnest([false, true]) AS whole_words),
passes AS (
    SELECT whole_words, vocabulary,
           row_number() OVER (PARTITION BY whole_words, vocabulary ORDER BY pass_no) AS step,
           list({
               'id': rule_id, 'label': label,
               'on_term': tested = 'term', 'exact': match_kind = 'exact',
               'pattern': CASE
                   WHEN whole_words AND match_kind = 'regex'
                        AND regexp_full_match(pattern, '[A-Z]{1,3}')
                   THEN '(^|[^A-Za-z])' || pattern || '([^A-Za-z]|$)' ELSE pattern END
           } ORDER BY rule_id) AS rules
    FROM term_rules, variants
    GROUP BY whole_words, vocabulary, pass_no
),
walk AS (
    SELECT whole_words, vocabulary, start_term, category,
           0::BIGINT AS step, start_term AS term, []::BIGINT[] AS matched
    FROM starts, variants
    UNION ALL
    SELECT whole_words, vocabulary, start_term, category,
           step, coalesce(hits[1].label, term), [hit.id FOR hit IN hits]
    FROM (
        SELECT w.whole_words, w.vocabulary, w.start_term, w.category, p.step, w.term,
               list_filter(p.rules, lambda r: CASE
                   WHEN r.exact THEN if(r.on_term, w.term, w.category) = r.pattern
                   ELSE regexp_matches(if(r.on_term, w.term, w.category), r.pattern) END) AS hits
        FROM walk w
        JOIN passes p
          ON p.whole_words = w.whole_words AND p.vocabulary = w.vocabulary AND p.step = w.step + 1
    )
)
SELECT * FROM walk
