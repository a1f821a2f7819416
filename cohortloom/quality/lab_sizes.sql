-- uses: lab_values
SELECT site, lbtestcd, round(log(typed) * 50) / 50 AS size, divisor, count(*) AS n
FROM (SELECT DISTINCT rec_id, usubjid[:11] AS site, lbtestcd, typed, if(rescaled, 1000, 1) AS divisor
      FROM lab_values WHERE typed > 0 AND isfinite(typed))
GROUP BY ALL
