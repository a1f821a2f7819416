WITH texts AS (
    SELECT 'interventions' AS table_name, rec_id, usubjid, indur AS raw_text FROM interventions
    UNION SELECT 'symptom_history', rec_id, usubjid, sadur FROM symptom_history
    UNION SELECT 'encounters', rec_id, usubjid, hodur FROM encounters
), parts AS (
    -- The form is the text with N for each number; each number's unit is the next letter.
    SELECT *, lower(trim(raw_text, ' ')) AS tidy,
           regexp_replace(tidy, '[0-9]+(\.[0-9]+)?', 'N', 'g') AS form,
           regexp_extract_all(tidy, '[0-9]+(\.[0-9]+)?') AS numbers,
           regexp_extract_all(form, 'N *([a-z]?)', 1) AS units
    FROM texts WHERE raw_text <> ''
)
SELECT table_name, rec_id, usubjid, raw_text,
       CASE WHEN regexp_full_match(form, 'p(Nw)?(Nd)?(t(Nh)?(Nm)?(Ns)?)?') AND form[-1] NOT IN ('p', 't')
              OR regexp_full_match(form, '(ca\.)? *N *((h|d|w|hours?|days?|weeks?)\.?)?')
            THEN list_sum([
                numbers[n]::DOUBLE * CASE units[n] WHEN 'w' THEN 7 WHEN 'h' THEN 1 / 24
                                     WHEN 'm' THEN 1 / 1440 WHEN 's' THEN 1 / 86400 ELSE 1 END
                FOR n IN range(1, len(numbers) + 1)]) END AS length_days,
       try_cast(regexp_replace(raw_text, '[^0-9.]', '', 'g') AS DOUBLE) AS digits_only,
       coalesce(abs(length_days - digits_only) > 0.001,
                (length_days IS NULL) <> (digits_only IS NULL)) AS misread
FROM parts
