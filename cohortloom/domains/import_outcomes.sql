SELECT usubjid, dscdstdy, dsdecod, dsdy, dsstdy,
       CASE
           WHEN regexp_matches(t, 'hospitali[sz]|ongoing')
                OR t IN ('in hospital', 'transferred to another unit') THEN 'ongoing care'
           WHEN contains(t, 'death') OR t IN ('died', 'deceased', 'died (non-covid)') THEN 'death'
           WHEN contains(t, 'discharge') OR t = 'alive' THEN 'discharge'
           WHEN contains(t, 'transfer')
                OR t IN ('palliative', 'long term care facility', 'quarantine center')
                THEN 'transferred'
           WHEN t IN ('missing in database', 'unknown', 'not recorded') THEN 'unknown outcome'
           ELSE nullif(t, '')
       END AS outcome
FROM (SELECT *, lower(dsterm) AS t FROM dispositions)
QUALIFY count(*) OVER (PARTITION BY usubjid) = 1
