-- uses: import_demographics
WITH ages AS (
    SELECT usubjid, CASE WHEN age <= 120 THEN age END AS age,
           CASE WHEN age < 120 THEN least(floor(age)::INTEGER // 5 * 5, 100) END AS five,
           CASE WHEN age < 120 THEN least(floor(age)::INTEGER // 10 * 10, 90) END AS ten
    FROM import_demographics
)
SELECT usubjid, age,
       '[' || five || ',' || if(five = 100, 120, five + 5) || ')' AS agegp5,
       if(ten = 90, '90+', ten || '-' || (ten + 9)) AS slider_agegp10,
       ten AS lower_age_bound, if(ten = 90, 119, ten + 9) AS upper_age_bound
FROM ages
