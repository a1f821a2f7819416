"""Prepare a multi-study hospital cohort for analysis with Spark.

Transforms long-format, coded domain tables into a cleaned wide table with one row per subject,
and produces the accompanying data quality checks, vocabulary reports and summaries.
"""

__version__ = "0.1.0"
