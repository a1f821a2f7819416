-- Each subject's latest plausible admission reading per test code.
-- uses: vital_readings
SELECT * FROM vital_readings
WHERE at_admission AND plausible
QUALIFY row_number() OVER (PARTITION BY usubjid, vstestcd ORDER BY vsdy DESC NULLS LAST, rec_id) = 1
