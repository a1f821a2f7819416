-- uses: preprocess_subjects
WITH subjects AS (
    SELECT region, income, (outcome = 'death')::INTEGER AS died,
           avg(died) OVER (PARTITION BY slider_agegp10) AS band_fatality
    FROM preprocess_subjects
    WHERE NOT embargo_length AND outcome IN ('death', 'discharge')
),
groups AS (
    SELECT region, income, count(*) AS n, sum(died)::BIGINT AS n_deaths, avg(died) AS p,
           sum(band_fatality) AS expected_deaths, 1.96::DOUBLE AS z
    FROM subjects
    GROUP BY region, income
)
SELECT region, income, n AS n_subjects, n_deaths, p AS fatality,
       if(n_deaths = 0, 0, (centre - reach) / (1 + z * z / n)) AS ci_low,
       (centre + reach) / (1 + z * z / n) AS ci_high,
       expected_deaths, n_deaths / nullif(expected_deaths, 0) AS mortality_ratio
FROM (SELECT *, p + z * z / (2 * n) AS centre,
             z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS reach
      FROM groups)
