-- uses: assemble_subjects
WITH filled AS (
    SELECT studyid, count(*) AS n_subjects,
           count(COLUMNS('^(date_admit|age|sex|ethnic|country|cov_det_id|ever_icu|outcome)$')),
           count(COLUMNS('^(vs|lab)_.*'))
    FROM assemble_subjects
    GROUP BY studyid
),
long AS (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (studyid, n_subjects)) INTO NAME variable VALUE n_filled
)
SELECT studyid, variable, n_subjects, n_filled, n_filled / n_subjects AS share_filled,
       (SELECT sum(n_filled) / sum(n_subjects) FROM long other
        WHERE other.variable = own.variable AND other.studyid <> own.studyid) AS share_elsewhere
FROM long own
