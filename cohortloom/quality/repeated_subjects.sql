SELECT table_name, usubjid, count(*) AS n_rows, count(DISTINCT rec_id) AS n_records,
       count(DISTINCT content) AS n_versions, n_versions = 1 AS recoverable
FROM (
    SELECT 'demographics' AS table_name, usubjid, rec_id,
           dense_rank() OVER (ORDER BY studyid, rfstdtc, age, ageu, sex, ethnic, country) AS content
    FROM demographics
    UNION ALL
    SELECT 'dispositions', usubjid, rec_id,
           dense_rank() OVER (ORDER BY dsterm, dscdstdy, dsdecod, dsdy, dsstdy, dsmodify)
    FROM dispositions
)
GROUP BY table_name, usubjid
HAVING count(*) > 1
