-- uses: assemble_subjects, untrimmed_values, trim_limits, age_bands, admission_calendar, all_flags
WITH surviving AS (
    SELECT usubjid, list(variable) AS survivors
    FROM untrimmed_values JOIN trim_limits USING (variable, age_group)
    WHERE value BETWEEN coalesce(lower_limit, value) AND upper_limit
    GROUP BY usubjid
),
trimmed AS (
    SELECT usubjid,
           CASE WHEN list_contains(survivors, alias(COLUMNS('^(?:vs|lab|dur)_.*')))
                THEN COLUMNS('^(?:vs|lab|dur)_.*') END AS '\0'
    FROM assemble_subjects LEFT JOIN surviving USING (usubjid)
),
untouched AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(vs|lab|dur)_|^(age|date_admit)$'))
    FROM assemble_subjects
),
upper_respiratory AS (
    SELECT usubjid, bool_or(value) AS symptrcd_upper_respiratory_tract_symptoms
    FROM all_flags
    WHERE flag IN ('symptoms_upper_respiratory_tract_symptoms', 'symptoms_sore_throat',
                   'symptoms_runny_nose', 'symptoms_ear_pain')
    GROUP BY usubjid
)
SELECT * RENAME (ever_icu AS slider_icu_ever, country AS slider_country, sex AS slider_sex,
                 symptomatic AS slider_symptomatic),
       (age > 10)::INTEGER AS age_outlier,
       vs_weight / nullif((vs_height / 100) * (vs_height / 100), 0) AS vs_bmi_calc,
       coalesce(vs_bmi, vs_bmi_calc) AS bmi_comb,
       CASE WHEN bmi_comb IS NULL OR age IS NULL THEN NULL
            WHEN bmi_comb < 18.5 OR bmi_comb < 20.5 AND age > 64 THEN 'under nutrition'
            WHEN age <> 65 THEN 'normal nutrition' END AS und_nutr
FROM untouched
JOIN trimmed USING (usubjid)
JOIN age_bands USING (usubjid)
JOIN admission_calendar USING (usubjid)
LEFT JOIN upper_respiratory USING (usubjid)
