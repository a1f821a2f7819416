-- uses: preprocess_subjects
SELECT variable, slider_agegp10, count(*) AS n_values, avg(value) AS mean_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median_value,
       quantile_cont(value, 0.75) AS q3
FROM (UNPIVOT preprocess_subjects ON COLUMNS('^(vs|lab)_.*') INTO NAME variable VALUE value)
GROUP BY variable, slider_agegp10
