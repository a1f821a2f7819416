SELECT usubjid, bool_or(rpstresc = 'Y') FILTER (rpstresc IN ('Y', 'N')) AS comorbid_pregnancy
FROM reproductive
WHERE rptestcd = 'PREGIND'
GROUP BY usubjid
