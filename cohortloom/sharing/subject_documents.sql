-- uses: domain_rows
SELECT usubjid, ceil(count(*) / 1000)::BIGINT AS n_documents,
       count(*) FILTER (table_name = 'demographics') AS n_demographics,
       count(*) FILTER (table_name = 'microbiology') AS n_microbiology,
       count(*) FILTER (table_name = 'reproductive') AS n_reproductive,
       count(*) FILTER (table_name = 'vital_signs') AS n_vital_signs,
       count(*) FILTER (table_name = 'lab_results') AS n_lab_results,
       count(*) FILTER (table_name = 'dispositions') AS n_dispositions,
       count(*) FILTER (table_name = 'encounters') AS n_encounters,
       count(*) FILTER (table_name = 'symptom_history') AS n_symptom_history,
       count(*) FILTER (table_name = 'interventions') AS n_interventions
FROM domain_rows GROUP BY usubjid
