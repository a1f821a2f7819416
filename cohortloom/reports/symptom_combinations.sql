-- uses: import_demographics, all_flags
WITH chosen AS (
    SELECT flag FROM all_flags LEFT JOIN import_demographics USING (usubjid)
    WHERE starts_with(flag, 'symptoms_') AND flag <> 'symptoms_asymptomatic'
    GROUP BY flag
    ORDER BY count(studyid) FILTER (value) DESC, flag
    LIMIT 5
),
subjects AS (
    SELECT coalesce(string_agg(flag, ';' ORDER BY flag) FILTER (value), '') AS combination
    FROM import_demographics JOIN all_flags USING (usubjid) JOIN chosen USING (flag)
    GROUP BY usubjid
    HAVING count(*) = (SELECT count(*) FROM chosen)
)
SELECT combination, count(*) AS n_subjects, count(*) / sum(count(*)) OVER () AS share
FROM subjects
GROUP BY combination
