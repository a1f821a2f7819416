-- uses: import_demographics, age_bands, import_outcomes
SELECT agegp5, sex AS slider_sex,
       CASE WHEN outcome IN ('death', 'discharge') THEN outcome END AS outcome_group,
       count(*) AS n_subjects, count(*) / sum(count(*)) OVER () AS share
FROM import_demographics JOIN age_bands USING (usubjid) LEFT JOIN import_outcomes USING (usubjid)
WHERE agegp5 IS NOT NULL AND sex IS NOT NULL
GROUP BY agegp5, slider_sex, outcome_group
