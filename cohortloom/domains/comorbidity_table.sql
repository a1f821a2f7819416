-- uses: comorbidity_flags
SELECT usubjid,
       coalesce(string_agg(flag, ';' ORDER BY flag) FILTER (value), '') AS flags_true,
       coalesce(string_agg(flag, ';' ORDER BY flag) FILTER (NOT value), '') AS flags_false
FROM comorbidity_flags
GROUP BY usubjid
