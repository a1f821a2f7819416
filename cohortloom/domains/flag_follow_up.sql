-- uses: harmonise_symptom_history
SELECT * FROM (
    SELECT *, CASE WHEN studyid <> 'STDELVO' OR satpt <> 'FOLLOW-UP' THEN 'other'
                   WHEN satpt = 'FOLLOW-UP' THEN 'fup_study' END AS fup_comorb
    FROM harmonise_symptom_history
)
FULL JOIN (
    SELECT DISTINCT usubjid, true AS fup_hospitalised
    FROM encounters
    WHERE hooccur = 'Y'
      AND hoterm = 'Hospitalization with COVID-19 or Diagnosed with COVID19 during a hospital stay'
) USING (usubjid)
