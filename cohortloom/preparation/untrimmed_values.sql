-- Every measurement and duration that enters outlier removal, with its age group.
-- uses: assemble_subjects
SELECT usubjid, variable, value,
       CASE WHEN starts_with(variable, 'dur_') THEN 'all'
            WHEN age IS NULL OR age > 120 THEN 'unknown'
            WHEN age > 10 THEN 'over_10' ELSE 'up_to_10' END AS age_group
FROM (UNPIVOT assemble_subjects ON COLUMNS('^(vs|lab|dur)_.*') INTO NAME variable VALUE value)
WHERE NOT (variable = 'vs_resp' AND (value <= 3 OR value <= 5 AND coalesce(age < 10, false)))
