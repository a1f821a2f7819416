-- The common treatments and pooled oxygen, one row per subject and flag.
-- uses: classified_treatments
SELECT usubjid, 'treat_' || treatment AS flag, bool_or(inoccur) AS value
FROM classified_treatments WHERE n_of_term >= 10 AND NOT is_excluded GROUP BY ALL
UNION ALL
SELECT usubjid, 'treat_oxygen_therapy', bool_or(inoccur)
FROM classified_treatments WHERE is_oxygen GROUP BY usubjid
