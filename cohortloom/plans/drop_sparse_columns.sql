-- uses: assemble_subjects, all_flags, flag_missingness
SELECT usubjid, ever_icu AS slider_icu_ever,
       coalesce(string_agg(flag, ';' ORDER BY flag) FILTER (value), '') AS flags_true,
       coalesce(string_agg(flag, ';' ORDER BY flag) FILTER (NOT value), '') AS flags_false
FROM assemble_subjects
LEFT JOIN (
    SELECT * FROM all_flags WHERE flag IN (SELECT variable FROM flag_missingness WHERE NOT dropped)
) USING (usubjid)
GROUP BY ALL
