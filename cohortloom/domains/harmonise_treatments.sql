-- uses: recoded_terms
SELECT rec_id, studyid, usubjid, r.slug AS treatment, inoccur = 'Y' AS inoccur,
       intrt AS intrt_original, inmodify, incat, inevintx, indur, instdy, incdstdy, inendy, indy,
       inindc
FROM interventions i
JOIN recoded_terms r
  ON r.vocabulary = 'IN' AND r.category IS NOT DISTINCT FROM incat
 AND r.start_term IS NOT DISTINCT FROM coalesce(nullif(inmodify, ''), upper(intrt))
WHERE inpresp = 'Y' AND i.inoccur IN ('Y', 'N') AND inevintx <> 'BEFORE HOSPITAL ADMISSION'
  AND incat IS DISTINCT FROM 'MEDICAL HISTORY'
