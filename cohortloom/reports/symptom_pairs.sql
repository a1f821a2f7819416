-- uses: import_demographics, all_flags
WITH answers AS (
    SELECT usubjid, flag, value FROM import_demographics JOIN all_flags USING (usubjid)
    WHERE starts_with(flag, 'symptoms_')
)
SELECT a.flag AS flag_a, b.flag AS flag_b,
       count(*) FILTER (a.value AND b.value) AS n_both,
       count(*) FILTER (a.value AND NOT b.value) AS n_only_a,
       count(*) FILTER (NOT a.value AND b.value) AS n_only_b,
       count(*) FILTER (NOT a.value AND NOT b.value) AS n_neither,
       CASE WHEN count(DISTINCT a.value) = 2 AND count(DISTINCT b.value) = 2
            THEN corr(a.value::INTEGER, b.value::INTEGER) END AS phi
FROM answers a JOIN answers b ON a.usubjid = b.usubjid AND a.flag < b.flag
GROUP BY a.flag, b.flag
