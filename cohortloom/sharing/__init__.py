"""Export the cohort as a k-anonymous table or as per-subject documents."""
