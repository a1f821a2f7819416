-- uses: flag_follow_up
SELECT sacat, fup_comorb, fup_hospitalised,
       count(*) AS n_rows, count(DISTINCT usubjid) AS n_subjects
FROM flag_follow_up
GROUP BY ALL
