-- uses: preprocess_subjects
WITH durations AS (
    SELECT outcome, slider_agegp10, dsstdy AS hospital,
           CASE WHEN slider_icu_ever THEN hoendy - hostdy + 1 END AS icu,
           dur_imv AS imv, dur_niv AS niv
    FROM preprocess_subjects
    WHERE outcome IN ('death', 'discharge')
)
SELECT measure, outcome, slider_agegp10, count(*) AS n_subjects, avg(days) AS mean_days,
       quantile_cont(days, 0.25) AS q1_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.75) AS q3_days
FROM (UNPIVOT durations ON hospital, icu, imv, niv INTO NAME measure VALUE days)
WHERE days >= 1
GROUP BY measure, outcome, slider_agegp10
