-- uses: assemble_subjects, all_flags
WITH names AS (
    SELECT flag FROM all_flags
    UNION SELECT unnest(['comorbid_pregnancy', 'treat_oxygen_therapy', 'icu_treat_oxygen_therapy'])
),
counted AS (
    SELECT n.flag AS variable, count(*) FILTER (value) AS n_true,
           count(*) FILTER (NOT value) AS n_false, count(s.usubjid) - count(value) AS n_null,
           n_null / nullif(count(s.usubjid), 0) AS share_null
    FROM names n
    LEFT JOIN assemble_subjects s ON s.ever_icu OR NOT starts_with(n.flag, 'icu_treat_')
    LEFT JOIN all_flags f ON f.usubjid = s.usubjid AND f.flag = n.flag
    GROUP BY n.flag
)
SELECT *, coalesce(share_null >= 0.895, false) AS dropped FROM counted
