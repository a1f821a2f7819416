-- uses: domain_rows
WITH checked AS (
    SELECT table_name, rec_id, usubjid, [
        CASE WHEN count(*) OVER (PARTITION BY table_name, rec_id) > 1 THEN 'sent_twice' END,
        CASE WHEN usubjid NOT IN (SELECT usubjid FROM demographics) THEN 'unknown_subject' END,
        CASE WHEN coalesce(rpstresc, hooccur, saoccur, inoccur) NOT IN ('Y', 'N', 'U', '')
             THEN 'bad_answer' END,
        CASE WHEN NOT regexp_full_match(nullif(coalesce(vsstresn, lborres), ''),
                                        ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             THEN 'not_numeric' END,
        CASE WHEN hoendy < hostdy OR inendy < instdy THEN 'ends_before_start' END,
        CASE WHEN rfstdtc > DATE '2023-01-10' THEN 'after_pull' END
    ] AS problems
    FROM domain_rows
)
SELECT DISTINCT table_name, rec_id, problem, usubjid
FROM (SELECT *, unnest(problems) AS problem FROM checked)
WHERE problem IS NOT NULL
