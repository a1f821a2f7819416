-- Every result of the ten tests with its numeric value, rescaled, and the test's upper limit.
SELECT *,
       CASE WHEN regexp_full_match(lborres, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN trim(lborres)::DOUBLE END AS typed,
       lbtestcd IN ('LYM', 'NEUT', 'WBC') AND typed > 100 AS rescaled,
       if(rescaled, typed / 1000, typed) AS result,
       CASE WHEN lbtestcd IN ('ALT', 'APTT', 'AST', 'BILI') THEN 2000
            WHEN lbtestcd = 'CRP' THEN 500 WHEN lbtestcd = 'PT' THEN 105 ELSE 100 END AS high
FROM lab_results
WHERE lbtestcd IN ('ALT', 'APTT', 'AST', 'BILI', 'CRP', 'LYM', 'NEUT', 'PT', 'UREAN', 'WBC')
