-- uses: age_bands, all_flags, flag_missingness
SELECT flag AS variable, slider_agegp10, count(*) AS n_answered, count(*) FILTER (value) AS n_true,
       avg(value::INTEGER) AS prevalence
FROM age_bands JOIN all_flags USING (usubjid)
WHERE flag IN (SELECT variable FROM flag_missingness WHERE NOT dropped)
GROUP BY flag, slider_agegp10
