-- uses: untrimmed_values
WITH sorted AS (
    SELECT variable, age_group, count(*) AS n_values, list(value ORDER BY value) AS v,
           25 * (n_values - 1) AS low, 975 * (n_values - 1) AS high
    FROM untrimmed_values
    GROUP BY variable, age_group
),
-- Positions are in thousandths, so that they are exact.
limits AS (
    SELECT variable, age_group, n_values,
           CASE WHEN age_group <> 'all' THEN v[low // 1000 + 1]
               + (v[(low + 999) // 1000 + 1] - v[low // 1000 + 1]) * (low % 1000 / 1000)
           END AS lower_limit,
           v[high // 1000 + 1]
               + (v[(high + 999) // 1000 + 1] - v[high // 1000 + 1]) * (high % 1000 / 1000)
               AS upper_limit
    FROM sorted
)
SELECT limits.*, count(*) FILTER (value < lower_limit) AS n_below,
       count(*) FILTER (value > upper_limit) AS n_above
FROM limits JOIN untrimmed_values USING (variable, age_group)
GROUP BY ALL
