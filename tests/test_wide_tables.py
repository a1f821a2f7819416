"""Tests for the per-subject and per-flag processing cost of wide tables."""

from __future__ import annotations

import pytest

from cohortloom.operators import flags
from cohortloom.plans import build
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.literal import literal_table
from tests.made_up import write_delivery


@pytest.fixture
def wide(spark):
    schema = "usubjid string, a boolean, b boolean, c boolean"
    df = literal_table(spark, [("S1", True, None, False)], schema).repartition(2)
    return df.toDF("usubjid", "treat_a;é", "treat_b", "treat_c'\\")


def test_collapse_flags_avoids_interpreted_lambdas(wide, capsys):
    collapsed_df = flags.collapse_flags(wide)
    collapsed_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert collapsed_df.collect() == [("S1", "treat_a;é", "treat_c'\\")]
    assert flags.collapse_flags(wide.select("usubjid")).collect() == [("S1", "", "")]


def test_bucket_count_rounds_up_to_multiple_of_cores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(build, "SUBJECTS_PER_BUCKET", 1)
    n_cores = spark.sparkContext.defaultParallelism
    subjects = [{"usubjid": f"S{i}"} for i in range(n_cores + 1)]
    delivery = Delivery(spark, write_delivery(tmp_path, demographics=subjects))
    assert build.choose_bucket_count(delivery) == 2 * n_cores


def test_unpivot_drops_null_flags(wide, capsys):
    long_df = flags.Flags.of_table(wide).values
    long_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert long_df.collect() == [("S1", "treat_a;é", True), ("S1", "treat_c'\\", False)]
    for columns in (["usubjid"], ["usubjid", "treat_b"]):
        assert flags.Flags.of_table(wide.select(*columns)).values.collect() == []
