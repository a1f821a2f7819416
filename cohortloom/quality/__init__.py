"""Data quality checks for a delivery, and reports on what the import excludes and why."""
