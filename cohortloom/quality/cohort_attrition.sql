-- uses: assemble_subjects
WITH steps AS (
    SELECT left(d.usubjid, 7) AS study, s.usubjid IS NOT NULL AS single,
           cov_det_id = 'POSITIVE' OR clin_diag_covid_19 AS confirmed,
           confirmed AND date_admit IS NOT NULL AS dated,
           dated AND date_admit <= DATE '2022-12-27' AS past_embargo,
           past_embargo AND outcome IN ('death', 'discharge') AS resolved
    FROM (SELECT DISTINCT usubjid FROM demographics) d
    LEFT JOIN assemble_subjects s ON s.usubjid = d.usubjid
)
SELECT study, count(*) AS n_registered, count(*) FILTER (single) AS n_single,
       count(*) FILTER (confirmed) AS n_confirmed, count(*) FILTER (dated) AS n_dated,
       count(*) FILTER (past_embargo) AS n_past_embargo, count(*) FILTER (resolved) AS n_resolved
FROM steps
GROUP BY study
