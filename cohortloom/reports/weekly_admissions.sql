-- uses: import_demographics
WITH weeks AS (
    SELECT country, date_admit - dayofweek(date_admit)::INTEGER AS week_start,
           count(*) AS n_admitted
    FROM import_demographics
    WHERE date_admit IS NOT NULL
    GROUP BY ALL
)
SELECT w.*,
       (sum(past.n_admitted) FILTER (past.week_start >= w.week_start - 21))::BIGINT AS n_four_weeks,
       sum(past.n_admitted)::BIGINT AS n_cumulative
FROM weeks w
JOIN weeks past ON past.country IS NOT DISTINCT FROM w.country AND past.week_start <= w.week_start
GROUP BY w.country, w.week_start, w.n_admitted
