-- Every vital sign row with its numeric value and the limits of its test.
SELECT *,
       CASE WHEN regexp_full_match(vsstresn,
                                   ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN trim(vsstresn)::DOUBLE END AS reading,
       CASE WHEN vstestcd IN ('OXYSAT', 'BMI', 'MUARMCIR') THEN 100
            WHEN vstestcd = 'TEMP' THEN 44
            WHEN vstestcd = 'RESP' THEN 60
            WHEN vstestcd IN ('HEIGHT', 'HR', 'MAP', 'PULSE', 'SYSBP') THEN 250
            WHEN vstestcd IN ('DIABP', 'WEIGHT') THEN 300 END AS high,
       CASE vstestcd WHEN 'OXYSAT' THEN 1 WHEN 'TEMP' THEN 30 ELSE 0 END AS low,
       reading IS NOT NULL AND (high IS NULL OR reading BETWEEN low AND high) AS plausible,
       vscat IN ('SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION', 'SIGNS AND SYMPTOMS AT ADMISSION')
           AS at_admission
FROM vital_signs
