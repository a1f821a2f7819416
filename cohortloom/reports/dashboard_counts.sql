-- uses: preprocess_subjects
SELECT grouping(slider_country, slider_monthyear, slider_agegp10, slider_sex, slider_icu_ever)
           ::INTEGER AS rolled_up,
       slider_country, slider_monthyear, slider_agegp10, slider_sex, slider_icu_ever,
       count(*) AS n_subjects, count(*) FILTER (outcome = 'death') AS n_deaths,
       count(*) FILTER (outcome = 'discharge') AS n_discharges
FROM preprocess_subjects
GROUP BY CUBE (slider_country, slider_monthyear, slider_agegp10, slider_sex, slider_icu_ever)
HAVING count(*) > 0
