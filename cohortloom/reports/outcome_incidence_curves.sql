-- uses: age_bands, import_outcomes
WITH days AS (
    SELECT slider_agegp10, dsstdy::BIGINT AS study_day,
           sum(count(*)) OVER (PARTITION BY slider_agegp10 ORDER BY dsstdy DESC)::BIGINT
               AS n_at_risk,
           count(*) FILTER (outcome = 'death') AS n_deaths,
           count(*) FILTER (outcome = 'discharge') AS n_discharges
    FROM age_bands JOIN import_outcomes USING (usubjid)
    WHERE slider_agegp10 IS NOT NULL AND dsstdy >= 1
    GROUP BY slider_agegp10, dsstdy
),
staying AS (
    SELECT *, (n_at_risk - n_deaths - n_discharges) / n_at_risk AS stays,
           coalesce(product(stays) OVER (PARTITION BY slider_agegp10 ORDER BY study_day
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS was_in
    FROM days
)
SELECT * EXCLUDE (stays, was_in), was_in * stays AS still_in,
       sum(was_in * n_deaths / n_at_risk) OVER so_far AS cum_death,
       sum(was_in * n_discharges / n_at_risk) OVER so_far AS cum_discharge
FROM staying
WINDOW so_far AS (PARTITION BY slider_agegp10 ORDER BY study_day)
