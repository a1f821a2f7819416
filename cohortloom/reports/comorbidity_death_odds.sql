-- uses: preprocess_subjects, all_flags
WITH strata AS (
    SELECT flag, count(*) AS n,
           count(*) FILTER (value AND outcome = 'death') AS a,
           count(*) FILTER (value AND outcome = 'discharge') AS b,
           count(*) FILTER (NOT value AND outcome = 'death') AS c,
           count(*) FILTER (NOT value AND outcome = 'discharge') AS d
    FROM preprocess_subjects JOIN all_flags USING (usubjid)
    WHERE starts_with(flag, 'comorbid_') AND outcome IN ('death', 'discharge')
      AND slider_agegp10 IS NOT NULL AND slider_sex IS NOT NULL
    GROUP BY flag, slider_agegp10, slider_sex
)
SELECT flag AS variable, sum(n)::BIGINT AS n_subjects, sum(a + b)::BIGINT AS n_exposed,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM strata
GROUP BY flag
