-- uses: assemble_subjects
-- The layout of the stored stages changes no row.
SELECT * FROM assemble_subjects
