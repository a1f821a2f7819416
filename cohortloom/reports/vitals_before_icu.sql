-- uses: vital_readings, import_icu_stays
SELECT usubjid, vstestcd, reading, (hostdy - vsdy)::BIGINT AS days_before
FROM vital_readings JOIN import_icu_stays USING (usubjid)
WHERE ever_icu AND vsdy <= hostdy AND plausible AND vstestcd IN ('HR', 'OXYSAT', 'RESP', 'TEMP')
QUALIFY row_number() OVER (PARTITION BY usubjid, vstestcd ORDER BY vsdy DESC, rec_id) = 1
