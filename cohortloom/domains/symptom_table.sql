-- uses: flag_follow_up, symptom_rows
WITH admission AS (
    SELECT * FROM flag_follow_up WHERE sacat = 'SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION'
),
onset AS (
    SELECT usubjid, first(sastdy ORDER BY rec_id) AS date_onset
    FROM admission WHERE saoccur GROUP BY usubjid
),
diagnosis AS (
    SELECT usubjid, bool_or(saoccur OR sapresp IS NULL) AS clin_diag_covid_19
    FROM flag_follow_up WHERE sacat = 'CLINICALLY-DIAGNOSED COVID-19' GROUP BY usubjid
),
status AS (
    SELECT usubjid, bool_or(if(saterm = 'asymptomatic', NOT saoccur, saoccur)) AS symptomatic
    FROM admission WHERE NOT starts_with(usubjid, 'STDELVO') GROUP BY usubjid
),
flags AS (
    SELECT usubjid,
           coalesce(string_agg(flag, ';' ORDER BY flag) FILTER (value), '') AS flags_true,
           coalesce(string_agg(flag, ';' ORDER BY flag) FILTER (NOT value), '') AS flags_false
    FROM symptom_rows WHERE n_of_term >= 100 GROUP BY usubjid
)
SELECT usubjid, date_onset, clin_diag_covid_19, symptomatic,
       coalesce(flags_true, '') AS flags_true, coalesce(flags_false, '') AS flags_false
FROM onset
FULL JOIN diagnosis USING (usubjid)
FULL JOIN status USING (usubjid)
FULL JOIN flags USING (usubjid)
