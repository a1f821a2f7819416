-- Every symptom and treatment row with the term from which its recode starts.
SELECT * FROM (
    SELECT 'SA' AS vocabulary,
           CASE WHEN samodify = '' THEN upper(saterm) ELSE samodify END AS start_term,
           sacat AS category, saoccur AS answer, usubjid, studyid
    FROM symptom_history
    UNION ALL
    SELECT 'IN', coalesce(nullif(inmodify, ''), upper(intrt)), incat, inoccur, usubjid, studyid
    FROM interventions
)
WHERE start_term IS NOT NULL
