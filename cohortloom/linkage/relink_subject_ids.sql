-- uses: domain_rows
WITH orphans AS (
    SELECT usubjid, upper(trim(usubjid, ' ')) AS typed,
           count(DISTINCT (table_name, rec_id)) AS n_records, min(entered_at)::DATE AS first_entry
    FROM domain_rows WHERE usubjid NOT IN (SELECT usubjid FROM demographics) GROUP BY usubjid
), registered AS (
    SELECT usubjid AS candidate_id, upper(trim(usubjid, ' ')) AS known, rfstdtc FROM demographics
), candidates AS (
    SELECT usubjid, candidate_id, 0 AS edits FROM orphans JOIN registered ON typed = known
    UNION
    -- DuckDB's levenshtein counts bytes, so the single edit of a code point is spelt out.
    SELECT usubjid, candidate_id, 1
    FROM orphans JOIN registered ON rfstdtc BETWEEN first_entry - 30 AND first_entry
    WHERE typed <> known AND list_bool_or([
        typed[:n] = known[:n]
        AND (typed[n + 2:] IN (known[n + 2:], known[n + 1:]) OR typed[n + 1:] = known[n + 2:])
        FOR n IN range(length(typed) + 1)])
), nearest AS (
    SELECT usubjid, count(*) AS n_candidates, min(edits) AS edits,
           CASE WHEN count(*) FILTER (edits = fewest) = 1
                THEN arg_min(candidate_id, edits) END AS best_id
    FROM (SELECT *, min(edits) OVER (PARTITION BY usubjid) AS fewest FROM candidates)
    GROUP BY usubjid
)
SELECT usubjid, n_records, first_entry, coalesce(n_candidates, 0) AS n_candidates, edits, best_id,
       CASE WHEN edits IS NULL THEN 'unknown'
            WHEN edits = 0 AND best_id IS NOT NULL THEN 'linked' ELSE 'review' END AS status
FROM orphans LEFT JOIN nearest USING (usubjid)
