-- The registrations that are compared, and the level to which each field agrees.
WITH details AS (
    SELECT DISTINCT ON (usubjid) usubjid, upper(trim(usubjid, ' ')) AS tidy, rfstdtc,
           age / CASE ageu WHEN 'YEARS' THEN 1 WHEN 'MONTHS' THEN 12 WHEN 'DAYS' THEN 365.25 END AS years,
           CASE WHEN years BETWEEN 0 AND 120 THEN years END AS known_age,
           CASE WHEN upper(sex) IN ('M', 'F') THEN upper(sex) END AS sex,
           nullif(upper(trim(ethnic, ' ')), '') AS ethnic, nullif(country, '') AS country
    FROM demographics ORDER BY rec_id
), places AS (
    SELECT usubjid, tidy, unnest(range(length(tidy))) AS n FROM details
), slips AS (
    SELECT a.usubjid AS one, b.usubjid AS two, 0 AS id FROM details a JOIN details b USING (tidy)
    UNION ALL
    SELECT a.usubjid, b.usubjid, 1 FROM places a JOIN places b
    ON a.tidy[:a.n] = b.tidy[:b.n] AND a.tidy[a.n + 2:] = b.tidy[b.n + 2:]
    UNION ALL
    SELECT a.usubjid, b.usubjid, 2
    FROM (SELECT usubjid, tidy[:n] || unnest([tidy[n + 2:], tidy[n + 2] || tidy[n + 1] || tidy[n + 3:]]) AS tidy
          FROM places) a JOIN details b USING (tidy)
)
SELECT a.usubjid, b.usubjid AS other_id, min(id) AS id,
       CASE WHEN a.rfstdtc = b.rfstdtc THEN 0 WHEN abs(a.rfstdtc - b.rfstdtc) <= 3 THEN 1
            WHEN a.rfstdtc <> b.rfstdtc THEN 2 END AS admission,
       CASE WHEN a.known_age = b.known_age THEN 0 WHEN abs(a.known_age - b.known_age) <= 1 THEN 1
            WHEN a.known_age <> b.known_age THEN 2 END AS age,
       (a.sex <> b.sex)::INTEGER AS sex, (a.ethnic <> b.ethnic)::INTEGER AS ethnic,
       (a.country <> b.country)::INTEGER AS country
FROM slips JOIN details a ON a.usubjid = least(one, two) JOIN details b ON b.usubjid = greatest(one, two)
WHERE one <> two GROUP BY ALL
