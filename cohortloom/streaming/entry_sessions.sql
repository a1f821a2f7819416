-- The sessions of a finished table, which is where the stream must end.
WITH records AS (
    SELECT DISTINCT rec_id, usubjid, usubjid[:11] AS site, entered_at FROM symptom_history
), pauses AS (
    SELECT *, entered_at > lag(entered_at) OVER (PARTITION BY site ORDER BY entered_at)
                           + INTERVAL 30 MINUTES AS is_after_pause
    FROM records
), numbered AS (
    SELECT *, count(*) FILTER (is_after_pause) OVER (PARTITION BY site ORDER BY entered_at) AS no
    FROM pauses
)
SELECT site, strftime(min(entered_at), '%Y-%m-%d %H:%M:%S') AS first_entry,
       strftime(max(entered_at), '%Y-%m-%d %H:%M:%S') AS last_entry,
       count(*) AS n_records, count(DISTINCT usubjid) AS n_subjects
FROM numbered GROUP BY site, no
