-- uses: latest_admission_readings
SELECT usubjid,
       max(reading) FILTER (vstestcd = 'BMI') AS vs_bmi,
       max(reading) FILTER (vstestcd = 'DIABP') AS vs_diabp,
       max(reading) FILTER (vstestcd = 'HEIGHT') AS vs_height,
       max(reading) FILTER (vstestcd = 'HR') AS vs_hr,
       max(reading) FILTER (vstestcd = 'MAP') AS vs_map,
       max(reading) FILTER (vstestcd = 'MUARMCIR') AS vs_muarmcir,
       max(reading) FILTER (vstestcd = 'PULSE') AS vs_pulse,
       max(reading) FILTER (vstestcd = 'RESP') AS vs_resp,
       max(reading) FILTER (vstestcd = 'SYSBP') AS vs_sysbp,
       max(reading) FILTER (vstestcd = 'TEMP') AS vs_temp,
       max(reading) FILTER (vstestcd = 'WEIGHT') AS vs_weight,
       max(reading) FILTER (source = 'OXYGEN THERAPY') AS vs_oxysat_oxygen_therapy,
       max(reading) FILTER (source = 'ROOM AIR') AS vs_oxysat_room_air,
       max(reading) FILTER (source IN ('', 'UNKNOWN')) AS vs_oxysat_unknown,
       max(reading) FILTER (source IN ('OXYGEN THERAPY', 'ROOM AIR', '', 'UNKNOWN')) AS vs_oxysat
FROM (SELECT *, if(vstestcd = 'OXYSAT', upper(vso2src), NULL) AS source
      FROM latest_admission_readings)
GROUP BY usubjid
