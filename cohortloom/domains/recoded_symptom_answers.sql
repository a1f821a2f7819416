-- The usable symptom and history answers under their harmonised terms, before one is chosen.
-- uses: recoded_terms
WITH answers AS (
    SELECT * REPLACE (if(saterm = 'CLINICALLY-DIAGNOSED COVID-19', saterm, sacat) AS sacat),
           CASE WHEN samodify = '' THEN upper(saterm) ELSE samodify END AS start_term
    FROM symptom_history
)
SELECT usubjid, r.slug AS saterm, rec_id, studyid, sacat, samodify, sapresp,
       saoccur = 'Y' AS saoccur, sady, sastdy, sadur, satpt
FROM answers a
JOIN recoded_terms r
  ON r.vocabulary = 'SA' AND r.start_term IS NOT DISTINCT FROM a.start_term AND r.category = a.sacat
WHERE a.saoccur IN ('Y', 'N')
  AND sacat IN ('CLINICALLY-DIAGNOSED COVID-19', 'MEDICAL HISTORY',
                'SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION',
                'SIGNS AND SYMPTOMS AT INITIAL ACUTE COVID-19 ILLNESS')
