-- The harmonised treatment answers, with what decides the flags that each counts for.
-- uses: harmonise_treatments
SELECT *,
       treatment IN ('extracorporeal', 'respiratory_support', 'high_flow_nasal_cannula',
                     'invasive_ventilation', 'non_invasive_ventilation', 'mask_oxygen_therapy',
                     'nasal_oxygen_therapy', 'oxygen_therapy') AS is_oxygen,
       treatment IN ('extracorporeal', 'inhaled_nitric_oxide', 'oxygen_therapy',
                     'prone_position_ventilation', 'prone_ventilation', 'prone_positioning',
                     'respiratory_support', 'tracheostomy', 'covid_19_vaccination',
                     'supplemental_oxygen_fio2') AS is_excluded,
       inevintx = 'AT HOSPITAL ADMISSION' OR indy = 1 AS on_first_day,
       count(*) OVER (PARTITION BY treatment) AS n_of_term,
       count(indy) OVER (PARTITION BY treatment) AS n_dated_of_term
FROM harmonise_treatments
WHERE treatment IS NOT NULL
