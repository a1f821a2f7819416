-- uses: domain_rows
WITH listed AS (
    SELECT left(usubjid, 7) AS study, table_name AS source, usubjid,
           count(*) FILTER (table_name = 'demographics') OVER (PARTITION BY usubjid) AS times
    FROM domain_rows
)
SELECT study, table_name,
       count(DISTINCT usubjid) FILTER (times = 1) AS n_enrolled,
       count(DISTINCT usubjid) FILTER (source = table_name AND times = 1) AS n_covered,
       count(DISTINCT usubjid) FILTER (source = table_name AND times > 1) AS n_repeated,
       count(DISTINCT usubjid) FILTER (source = table_name AND times = 0) AS n_unknown,
       count(*) FILTER (source = table_name) AS n_rows,
       count(*) FILTER (source = table_name AND times <> 1) AS n_rows_lost
FROM listed, (
    SELECT unnest(['microbiology', 'reproductive', 'vital_signs', 'lab_results', 'dispositions',
                   'encounters', 'symptom_history', 'interventions']) AS table_name
)
GROUP BY study, table_name
