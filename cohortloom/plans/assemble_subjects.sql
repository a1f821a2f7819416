-- uses: import_demographics, import_microbiology, symptom_table, treatment_table, import_icu_stays
-- uses: import_lab_results, import_vital_signs, import_outcomes, all_flags
SELECT * FROM import_demographics
LEFT JOIN import_microbiology USING (usubjid)
LEFT JOIN (SELECT * EXCLUDE (flags_true, flags_false) FROM symptom_table) USING (usubjid)
LEFT JOIN (SELECT * EXCLUDE (flags_true, flags_false) FROM treatment_table) USING (usubjid)
LEFT JOIN import_icu_stays USING (usubjid)
LEFT JOIN import_lab_results USING (usubjid)
LEFT JOIN import_vital_signs USING (usubjid)
LEFT JOIN import_outcomes USING (usubjid)
JOIN (
    SELECT usubjid,
           coalesce(string_agg(flag, ';' ORDER BY flag) FILTER (value), '') AS flags_true,
           coalesce(string_agg(flag, ';' ORDER BY flag) FILTER (NOT value), '') AS flags_false
    FROM import_demographics LEFT JOIN all_flags USING (usubjid)
    GROUP BY usubjid
) USING (usubjid)
