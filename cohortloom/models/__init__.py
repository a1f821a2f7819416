"""Statistical models of the cohort. All passes over subject-level data run in Spark."""
