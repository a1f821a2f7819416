-- uses: harmonise_treatments
WITH days AS (
    SELECT usubjid, treatment, indy::BIGINT AS day, bool_or(inoccur) AS is_on
    FROM harmonise_treatments
    WHERE treatment IN ('invasive_ventilation', 'non_invasive_ventilation') AND indy IS NOT NULL
    GROUP BY ALL
),
on_days AS (
    SELECT *, day - lag(day) OVER (PARTITION BY usubjid, treatment ORDER BY day) AS gap,
           EXISTS (SELECT 1 FROM days eve
                   WHERE eve.usubjid = d.usubjid AND eve.treatment = d.treatment
                     AND eve.day = d.day - 1) AS eve_recorded
    FROM days d
    WHERE is_on
),
numbered AS (
    SELECT *, sum(if(gap = 1 OR gap = 2 AND NOT eve_recorded, 0, 1))
                  OVER (PARTITION BY usubjid, treatment ORDER BY day)::INTEGER AS episode_no
    FROM on_days
)
SELECT usubjid, treatment, episode_no, min(day) AS first_day, max(day) AS last_day,
       count(*) AS days_on
FROM numbered
GROUP BY ALL
