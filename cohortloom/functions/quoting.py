"""Quote arbitrary text for use as a column name."""

from __future__ import annotations


def quoted(column: str) -> str:
    """Backtick-quote a column name so that Spark treats its dots and backticks literally."""
    return f"`{column.replace('`', '``')}`"
