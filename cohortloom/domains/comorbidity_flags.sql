-- The answers on common earlier illnesses, one row per subject and flag.
-- uses: harmonise_symptom_history
SELECT usubjid, 'comorbid_' || saterm AS flag, saoccur AS value
FROM harmonise_symptom_history
WHERE sacat = 'MEDICAL HISTORY' AND saterm IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY saterm) >= 100
