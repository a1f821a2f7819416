"""Deduplicate a corpus to one representative row per group of near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.corpus import Corpus
from cohortloom.sources.locations import materialise


def keep_representatives(corpus: Corpus, assignments: DataFrame) -> DataFrame:
    """Return one input row for each ``doc`` that is its own ``leader``, even if it is duplicated.

    ``assignments`` has one row per corpus row. Only the keys of non-leaders and duplicated leaders
    are joined with the texts, and only duplicated rows are ranked.
    """
    key_counts = assignments.groupBy(
        "doc", (F.col("doc") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialise(
        key_counts.where(~F.col("leads") | (F.col("count") > 1))
    )
    representatives = corpus.rows.join(duplicate_keys.select("doc"), "doc", "left_anti")
    duplicate_leaders = duplicate_keys.where("leads").select("doc")
    if not duplicate_leaders.isEmpty():
        dedup_window = Window.partitionBy("doc").orderBy(F.col("others").cast("string"))
        duplicate_rows = corpus.rows.join(duplicate_leaders, "doc", "left_semi")
        ranked = duplicate_rows.withColumn("no", F.row_number().over(dedup_window))
        representatives = representatives.unionByName(ranked.where("no = 1").drop("no"))
    return corpus.restore(representatives)
