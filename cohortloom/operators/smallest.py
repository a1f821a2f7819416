"""Selection of the n smallest rows of a few very large groups, where n may be most of a group.

Rows are counted in narrow value bins. The counts identify the bin that contains each group's
cutoff, and only that bin is sorted. If ties make it too large for a single task, the sort is
distributed.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.operators.ordering import with_exclusive_prefix_sum
from cohortloom.sources.literal import literal_table

SORTED_BY_ONE_TASK = 200_000

# Values up to a million need fewer than 2,000 bins.
_BINS_PER_LOG_UNIT = 128


def smallest_per_group(
    df: DataFrame, group: str, value: str, tiebreaker: str, limits: Mapping[str, int]
) -> DataFrame:
    """Return the smallest rows of each group, ordered by ``value`` and then ``tiebreaker``.

    ``limits`` maps each group to include to its number of rows. Values must be finite. The input is
    read up to three times, so it must be deterministic.
    """
    bin_expr = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned = df.withColumn("_band", bin_expr)
    remaining, cutoffs = dict(limits), {}
    for name, bin_id, count in sorted(binned.groupBy(group, "_band").count().collect()):
        if remaining.get(name, 0) > 0:
            cutoffs[name] = (bin_id, remaining[name], count)
            remaining[name] -= count
    sizes = [count for *_, count in cutoffs.values()]
    cutoffs_df = literal_table(
        df.sparkSession,
        (
            (name, *cutoff[:2], n)
            for (name, cutoff), n in zip(cutoffs.items(), accumulate(sizes, initial=0))
        ),
        f"{group} string, _cut bigint, _wanted bigint, _in_earlier_groups bigint",
    )
    joined = binned.join(F.broadcast(cutoffs_df), group)

    boundary = joined.where(F.col("_band") == F.col("_cut"))
    if max(sizes, default=0) <= SORTED_BY_ONE_TASK:
        rank = F.row_number().over(Window.partitionBy(group).orderBy(value, tiebreaker))
    else:
        boundary = with_exclusive_prefix_sum(
            boundary, "_before", F.lit(1), [group, value, tiebreaker]
        )
        rank = F.col("_before") - F.col("_in_earlier_groups") + 1
    selected_boundary = boundary.withColumn("_rank", rank).where(
        F.col("_rank") <= F.col("_wanted")
    )
    below_cutoff = joined.where(F.col("_band") < F.col("_cut"))
    return below_cutoff.select(*df.columns).union(selected_boundary.select(*df.columns))
