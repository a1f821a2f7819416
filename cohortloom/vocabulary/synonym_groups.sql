WITH RECURSIVE
records AS (
    SELECT 'SA' AS vocabulary, rec_id, upper(saterm) AS typed, upper(samodify) AS coded
    FROM symptom_history WHERE saterm <> '' AND samodify <> ''
    UNION
    SELECT 'IN', rec_id, upper(intrt), upper(inmodify)
    FROM interventions WHERE intrt <> '' AND inmodify <> ''
),
links AS (
    SELECT vocabulary, typed, coded, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY vocabulary, typed) AS total
    FROM records
    GROUP BY vocabulary, typed, coded
    QUALIFY n = total OR (n >= 5 AND 5 * n >= total)
),
edges AS (
    SELECT vocabulary, typed AS here, coded AS there FROM links
    UNION
    SELECT vocabulary, coded, typed FROM links
),
-- A group's first term has no neighbour before it, and reaches the others by later terms only.
reached AS (
    SELECT vocabulary, here AS term, here AS origin
    FROM edges GROUP BY vocabulary, here HAVING here <= min(there)
    UNION
    SELECT r.vocabulary, e.there, r.origin
    FROM reached r JOIN edges e ON e.vocabulary = r.vocabulary AND e.here = r.term
    WHERE e.there > r.origin
),
members AS (SELECT vocabulary, term, min(origin) AS group_term FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY vocabulary, group_term) AS group_size FROM members
