-- uses: assemble_subjects, admission_calendar, age_bands, drop_sparse_columns
WITH RECURSIVE forms AS (
    SELECT usubjid, coarsening::INTEGER AS coarsening,
           CASE WHEN coarsening < 3 THEN region END AS region,
           CASE WHEN coarsening < 2 THEN country END AS country,
           CASE WHEN coarsening = 0 THEN slider_monthyear
                WHEN coarsening < 3 THEN calendar_year_admit::VARCHAR END AS period,
           if(coarsening = 0, agegp5, slider_agegp10) AS age_band, sex, outcome
    FROM assemble_subjects JOIN admission_calendar USING (usubjid) JOIN age_bands USING (usubjid),
         range(4) steps(coarsening)
    WHERE NOT embargo_length
), attempts AS (
    SELECT *, count(*) OVER (PARTITION BY region, country, period, age_band, sex) AS group_size
    FROM forms WHERE coarsening = 0
    UNION ALL
    SELECT *, count(*) OVER (PARTITION BY region, country, period, age_band, sex)
    FROM forms JOIN (
        SELECT usubjid, coarsening + 1 AS coarsening FROM attempts WHERE group_size < 10
    ) USING (usubjid, coarsening)
)
SELECT * FROM (SELECT DISTINCT usubjid FROM forms)
LEFT JOIN (
    SELECT * FROM attempts JOIN drop_sparse_columns USING (usubjid) WHERE group_size >= 10
) USING (usubjid)
