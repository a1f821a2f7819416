-- uses: classified_treatments, treatment_flags
WITH support AS (
    SELECT usubjid,
           bool_or(inoccur) FILTER (is_oxygen AND on_first_day) AS d1_oxygen_therapy,
           arg_min(days, rec_id) FILTER (treatment = 'invasive_ventilation') AS dur_imv,
           arg_min(days, rec_id) FILTER (treatment = 'non_invasive_ventilation') AS dur_niv
    FROM (SELECT *, try_cast(regexp_replace(indur, '[^0-9.]', '', 'g') AS DOUBLE) AS days
          FROM classified_treatments)
    GROUP BY usubjid
)
SELECT usubjid, d1_oxygen_therapy, dur_imv, dur_niv,
       coalesce(string_agg(flag, ';' ORDER BY flag) FILTER (value), '') AS flags_true,
       coalesce(string_agg(flag, ';' ORDER BY flag) FILTER (NOT value), '') AS flags_false
FROM treatment_flags JOIN support USING (usubjid)
GROUP BY ALL
