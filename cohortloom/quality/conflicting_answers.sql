-- uses: recoded_symptom_answers
SELECT usubjid, saterm,
       count(DISTINCT rec_id) FILTER (saoccur) AS n_true,
       count(DISTINCT rec_id) FILTER (NOT saoccur) AS n_false,
       count(DISTINCT sacat)::INTEGER AS n_categories,
       first(sacat ORDER BY saoccur DESC, rec_id) AS kept_sacat
FROM recoded_symptom_answers
WHERE saterm IS NOT NULL
GROUP BY usubjid, saterm
HAVING n_true > 0 AND n_false > 0 OR n_categories > 1
