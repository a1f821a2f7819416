-- uses: recoded_symptom_answers
SELECT * FROM recoded_symptom_answers
QUALIFY row_number() OVER (PARTITION BY usubjid, saterm ORDER BY saoccur DESC, rec_id) = 1
