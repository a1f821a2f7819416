-- uses: harmonise_symptom_history, symptom_rows, harmonise_treatments
WITH answers AS (
    SELECT 'comorbid' AS family, saterm AS term
    FROM harmonise_symptom_history WHERE sacat = 'MEDICAL HISTORY'
    UNION ALL SELECT 'symptoms', flag FROM symptom_rows
    UNION ALL SELECT 'treat', treatment FROM harmonise_treatments
    UNION ALL SELECT 'icu_treat', treatment FROM harmonise_treatments WHERE indy IS NOT NULL
),
terms AS (SELECT family, term, count(*) AS n FROM answers WHERE term IS NOT NULL GROUP BY ALL)
SELECT family, minimum,
       count(*) FILTER (n >= minimum) AS n_terms_kept,
       count(*) FILTER (n < minimum) AS n_terms_lost,
       coalesce(sum(n) FILTER (n >= minimum), 0)::BIGINT AS n_rows_kept,
       coalesce(sum(n) FILTER (n < minimum), 0)::BIGINT AS n_rows_lost
FROM (SELECT unnest(['comorbid', 'symptoms', 'treat', 'icu_treat']) AS family)
CROSS JOIN (SELECT unnest([1, 10, 100, 1000]) AS minimum)
LEFT JOIN terms USING (family)
GROUP BY family, minimum
