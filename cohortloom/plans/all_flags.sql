-- Every non-null flag of every subject, enrolled or not.
-- uses: comorbidity_flags, import_pregnancy, symptom_rows, treatment_flags, icu_treatment_flags
SELECT * FROM comorbidity_flags WHERE flag <> 'comorbid_pregnancy'
UNION ALL
SELECT usubjid, 'comorbid_pregnancy', comorbid_pregnancy
FROM import_pregnancy WHERE comorbid_pregnancy IS NOT NULL
UNION ALL SELECT usubjid, flag, value FROM symptom_rows WHERE n_of_term >= 100
UNION ALL SELECT * FROM treatment_flags
UNION ALL SELECT * FROM icu_treatment_flags
