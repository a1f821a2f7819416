-- The common treatments and pooled oxygen since entering intensive care, per subject and flag.
-- uses: classified_treatments, import_icu_stays
WITH eligible AS (
    SELECT * FROM classified_treatments JOIN import_icu_stays USING (usubjid)
    WHERE ever_icu AND hostdy <= indy
)
SELECT usubjid, 'icu_treat_' || treatment AS flag, bool_or(inoccur) AS value
FROM eligible WHERE n_dated_of_term >= 10 AND NOT is_excluded GROUP BY ALL
UNION ALL
SELECT usubjid, 'icu_treat_oxygen_therapy', bool_or(inoccur)
FROM eligible WHERE is_oxygen GROUP BY usubjid
