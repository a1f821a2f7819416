SELECT usubjid, hooccur = 'Y' AS ever_icu, hody, hostdy, hoendy, hodur, hocdstdy
FROM encounters
WHERE hodecod = 'INTENSIVE CARE UNIT' AND hooccur IN ('Y', 'N')
QUALIFY row_number() OVER (PARTITION BY usubjid ORDER BY hody DESC NULLS LAST, rec_id) = 1
