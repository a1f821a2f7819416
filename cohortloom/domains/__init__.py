"""Subject-level transformations of the long-format tables, with one module per clinical domain.

Transformations take and return DataFrames. The jobs at the end of each module read a delivery
directory and overwrite the domain's table in the store.
"""
