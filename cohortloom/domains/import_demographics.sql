-- uses: country_lookup
WITH single AS (
    SELECT *, regexp_replace(lower(regexp_replace(strip_accents(ethnic), '[^\x00-\x7F]', '', 'g')),
                             '\s*\([^)]*\)', '', 'g') AS plain,
           translate(replace(replace(replace(plain, ' - ', '_'), '-', '_'), ' / ', '_'),
                     '/ ,', '___') AS tidy
    FROM demographics
    QUALIFY count(*) OVER (PARTITION BY usubjid) = 1
)
SELECT usubjid, studyid, rfstdtc AS date_admit,
       CASE WHEN age >= 0 AND NOT isnan(age) THEN CASE ageu
           WHEN 'YEARS' THEN age WHEN 'MONTHS' THEN age / 12 WHEN 'DAYS' THEN age / 365.25 END
       END AS age,
       CASE sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS sex,
       CASE WHEN tidy NOT IN ('', 'na', 'n_a') THEN tidy END AS ethnic,
       c.country, c.income, c.region
FROM single s LEFT JOIN country_lookup c ON c.alpha_3 = s.country
