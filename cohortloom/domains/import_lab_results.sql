-- uses: lab_values
WITH firsts AS (
    SELECT usubjid, lbtestcd, CASE WHEN result BETWEEN 0 AND high THEN result END AS checked
    FROM lab_values
    WHERE typed IS NOT NULL
      AND (lbcat = 'LABORATORY RESULTS ON ADMISSION'
           OR lbdy = 1 AND left(usubjid, 7) IN ('STBOMIK', 'STCUDRA', 'STGALPE', 'STKORVA'))
    QUALIFY row_number() OVER (PARTITION BY usubjid, lbtestcd ORDER BY rec_id) = 1
)
SELECT usubjid,
       max(checked) FILTER (lbtestcd = 'ALT') AS lab_alt,
       max(checked) FILTER (lbtestcd = 'APTT') AS lab_aptt,
       max(checked) FILTER (lbtestcd = 'AST') AS lab_ast,
       max(checked) FILTER (lbtestcd = 'BILI') AS lab_bili,
       max(checked) FILTER (lbtestcd = 'CRP') AS lab_crp,
       max(checked) FILTER (lbtestcd = 'LYM') AS lab_lym,
       max(checked) FILTER (lbtestcd = 'NEUT') AS lab_neut,
       max(checked) FILTER (lbtestcd = 'PT') AS lab_pt,
       max(checked) FILTER (lbtestcd = 'UREAN') AS lab_urean,
       max(checked) FILTER (lbtestcd = 'WBC') AS lab_wbc
FROM firsts
GROUP BY usubjid
