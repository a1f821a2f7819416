"""Summary reports on the prepared cohort.

Each report takes a preprocessed subject table, so it can also run on the stored analysis table.
The corresponding job in each module builds that input from a delivery, loading only the domains
the report needs.
"""
