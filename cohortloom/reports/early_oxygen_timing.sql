-- uses: classified_treatments
SELECT usubjid, inoccur AS d1_oxygen_therapy, treatment,
       if(inevintx = 'AT HOSPITAL ADMISSION', 'at_admi', 'within_24h') AS oxytreat_when
FROM classified_treatments
WHERE is_oxygen AND on_first_day
QUALIFY row_number() OVER (PARTITION BY usubjid ORDER BY inoccur DESC, rec_id) = 1
