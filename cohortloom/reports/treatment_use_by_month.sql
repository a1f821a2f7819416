-- uses: import_demographics, all_flags
WITH months AS (
    SELECT flag AS variable, date_trunc('month', date_admit)::DATE AS month_start,
           count(*) AS n_answered, count(*) FILTER (value) AS n_treated,
           avg(value::INTEGER) AS share
    FROM import_demographics JOIN all_flags USING (usubjid)
    WHERE date_admit IS NOT NULL AND regexp_matches(flag, '^(icu_)?treat_')
    GROUP BY ALL
)
SELECT m.*, earlier.share AS previous_share
FROM months m
LEFT JOIN months earlier
  ON earlier.variable = m.variable AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
