WITH results AS (
    SELECT usubjid, 'det ' || mbtestcd AS kind,
           CASE WHEN mbstresc = 'POSITIVE' THEN 'POSITIVE'
                WHEN mbstresc IN ('NEGATIVE', 'NO') THEN 'NEGATIVE' END AS result
    FROM microbiology
    WHERE mbtstdtl = 'DETECTION' AND mbtestcd IN ('CRONAVIR', 'SARSCOV2')
    UNION ALL
    SELECT usubjid, if(mbstresc = 'CORONAVIRIDAE', 'id CRONAVIR', 'id SARSCOV2'), 'POSITIVE'
    FROM microbiology
    WHERE mbtstdtl = 'IDENTIFICATION'
      AND mbstresc IN ('CORONAVIRIDAE', 'SEVERE ACUTE RESPIRATORY SYNDROME CORONAVIRUS 2')
)
SELECT usubjid,
       max(result) FILTER (kind = 'det CRONAVIR') AS cov_det_cronavir,
       max(result) FILTER (kind = 'det SARSCOV2') AS cov_det_sarscov2,
       max(result) FILTER (kind = 'id CRONAVIR') AS cov_id_cronavir,
       max(result) FILTER (kind = 'id SARSCOV2') AS cov_id_sarscov2,
       max(result) AS cov_det_id
FROM results
GROUP BY usubjid
