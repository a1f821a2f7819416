-- uses: import_demographics
WITH covered AS (
    SELECT DISTINCT usubjid, country, date_admit + (study_day - 1)::INTEGER AS census_date
    FROM (
        SELECT usubjid, country, date_admit,
               unnest(generate_series(
                   greatest(hostdy, 1)::BIGINT,
                   least(coalesce(hoendy, hostdy), DATE '2023-01-10' - date_admit + 1)::BIGINT
               )) AS study_day
        FROM encounters JOIN import_demographics USING (usubjid)
        WHERE hodecod = 'INTENSIVE CARE UNIT' AND hooccur = 'Y'
          AND hostdy IS NOT NULL AND date_admit IS NOT NULL
    )
)
SELECT today.country, today.census_date, count(*) AS n_in_icu,
       count(*) FILTER (yesterday.usubjid IS NULL) AS n_entered
FROM covered today
LEFT JOIN covered yesterday
  ON yesterday.usubjid = today.usubjid AND yesterday.census_date = today.census_date - 1
GROUP BY ALL
