-- uses: lab_values
WITH results AS (
    SELECT DISTINCT rec_id, usubjid[:11] AS site, lbtestcd, typed, if(rescaled, 1000, 1) AS divisor
    FROM lab_values WHERE typed > 0 AND isfinite(typed)
), medians AS (
    SELECT site, lbtestcd, count(*) AS n_values, median(typed) AS site_median,
           median(median(typed)) OVER (PARTITION BY lbtestcd) AS usual_median
    FROM results GROUP BY site, lbtestcd
), factors AS (
    SELECT *, CASE WHEN n_values >= 5
                   THEN pow(1000, round(log(site_median / usual_median) / 3)) END AS unit_factor
    FROM medians
)
SELECT factors.*, sum((divisor <> unit_factor)::INTEGER)::BIGINT AS n_disagree
FROM factors JOIN results USING (site, lbtestcd) GROUP BY ALL
