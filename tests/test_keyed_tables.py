"""Tests that reading a streaming keyed table does not sort in the scan stage."""

from __future__ import annotations

from cohortloom.sources.literal import literal_table
from cohortloom.sources.locations import Location
from cohortloom.streaming.tables import KeyedTable


def test_changes_are_sorted_only_after_the_shuffle(spark, tmp_path):
    ddl = "k string, treated boolean"
    table = KeyedTable(
        Location(spark, str(tmp_path)), ddl, ["k"], precedence=["treated"]
    )
    table.upsert(0, literal_table(spark, [("a", True), (None, False)], ddl))
    table.upsert(1, literal_table(spark, [("a", False), (None, True)], ddl))

    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    _, scan_stage = plan.split("Exchange")
    assert "Sort" not in scan_stage and "Aggregate" not in scan_stage
    assert dict(table.read().collect()) == {"a": True, None: True}
