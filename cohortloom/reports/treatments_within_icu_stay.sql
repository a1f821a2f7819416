-- uses: harmonise_treatments
WITH days AS (
    SELECT usubjid, treatment, indy, bool_and(indy < hostdy) AS is_before,
           bool_or(indy BETWEEN hostdy AND coalesce(hoendy, indy)) AS is_during
    FROM harmonise_treatments JOIN encounters USING (usubjid)
    WHERE inoccur AND treatment IS NOT NULL AND indy IS NOT NULL
      AND hodecod = 'INTENSIVE CARE UNIT' AND hooccur = 'Y' AND hostdy IS NOT NULL
      AND (hoendy IS NULL OR hoendy >= hostdy)
    GROUP BY ALL
)
SELECT usubjid, treatment, count(*) FILTER (is_before) AS days_before,
       count(*) FILTER (is_during) AS days_during,
       count(*) FILTER (NOT is_before AND NOT is_during) AS days_after
FROM days
GROUP BY ALL
