-- uses: vital_readings, lab_values
WITH measurements AS (
    SELECT usubjid, 'vital_signs' AS table_name, vstestcd AS test_code, vsstresn AS text,
           reading AS value, low, high, false AS rescaled
    FROM vital_readings WHERE high IS NOT NULL
    UNION ALL
    SELECT usubjid, 'lab_results', lbtestcd, lborres, result, 0, high, rescaled FROM lab_values
)
SELECT left(usubjid, 7) AS study, table_name, test_code, count(*) AS n_rows,
       count(*) FILTER (coalesce(text, '') = '') AS n_empty,
       count(*) FILTER (text <> '' AND value IS NULL) AS n_not_numeric,
       count(*) FILTER (value < low) AS n_low,
       count(*) FILTER (value > high) AS n_high,
       count(*) FILTER (value BETWEEN low AND high) AS n_valid,
       count(*) FILTER (rescaled) AS n_rescaled
FROM measurements
GROUP BY ALL
