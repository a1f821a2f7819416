-- The answers that count as admission symptoms, with the number of such answers on their term.
-- uses: flag_follow_up
SELECT usubjid, 'symptoms_' || saterm AS flag, saoccur AS value,
       count(*) OVER (PARTITION BY saterm) AS n_of_term
FROM flag_follow_up
WHERE NOT starts_with(usubjid, 'STDELVO') AND saterm <> 'covid-19_symptoms'
  AND (sacat = 'SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION'
       OR sacat = 'SIGNS AND SYMPTOMS AT INITIAL ACUTE COVID-19 ILLNESS' AND fup_hospitalised)
