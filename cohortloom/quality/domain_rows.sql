-- The rows of all nine domain tables together.
SELECT 'demographics' AS table_name, * FROM demographics
UNION ALL BY NAME SELECT 'microbiology' AS table_name, * FROM microbiology
UNION ALL BY NAME SELECT 'reproductive' AS table_name, * FROM reproductive
UNION ALL BY NAME SELECT 'vital_signs' AS table_name, * FROM vital_signs
UNION ALL BY NAME SELECT 'lab_results' AS table_name, * FROM lab_results
UNION ALL BY NAME SELECT 'dispositions' AS table_name, * FROM dispositions
UNION ALL BY NAME SELECT 'encounters' AS table_name, * FROM encounters
UNION ALL BY NAME SELECT 'symptom_history' AS table_name, * FROM symptom_history
UNION ALL BY NAME SELECT 'interventions' AS table_name, * FROM interventions
