"""Similarity self-join on MinHash signatures that avoids enumerating pairs within posting lists.

1. Each set is indexed under its (coordinate, value) pairs, called *tokens*, which are ordered by
   posting list length. Two sets that reach the match threshold must share a token in their
   *prefixes*, the first few tokens in that order, so the long posting lists can be skipped.
2. Sets that share prefix tokens tend to be assigned to the same *cell*, a bucket of bounded size.
   A task counts the collisions within a cell and verifies them (see ``inverted_lists``).
3. A prefix posting list is resolved if all its sets are in one cell or already in one component.
   In the remaining lists, each set outside the largest component *probes* the other sets' cells.

A million near-duplicates therefore cost a million probes. Sets that collide on many coordinates
without matching, such as pages generated from one template, would all probe one another. When such
sets overflow a cell, those that share too few members with other components to match are pruned
first.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import map_groups
from cohortloom.llm.inverted_lists import MatchCriteria, SetIndex
from cohortloom.operators.components import connected_components
from cohortloom.operators.joins import salted_join
from cohortloom.sources.locations import materialise, materialise_with_cleanup

# Approximate capacity of one task, which may also receive the same volume of probing sets.
SETS_PER_CELL = 1_000
MEMBERS_PER_CELL = 1_000_000

# When a group spans several cells, about this many sets probe all of them to connect them early.
NUM_PROBE_SETS = 8


def find_connected_components(
    sets: DataFrame,
    with_members: Callable[[DataFrame], DataFrame],
    criteria: MatchCriteria,
) -> DataFrame:
    """Return every ``node`` that is linked to another, with its ``component`` id.

    Args:
        sets: Materialised DataFrame with one row per distinct set: a unique numeric ``node`` id,
            its ``size`` and its ``signature``, an array of tokens.
        with_members: Adds the sorted ``members`` array to a subset of these rows. Applied only to
            sets that are candidates for a link.
    """
    spark = sets.sparkSession
    prefixes_df = materialise_with_cleanup(
        spark, partial(_compute_prefixes, sets, criteria.threshold)
    )
    assigned_df = materialise(
        with_members(_assign_cells(materialise(prefixes_df.join(sets, "node"))))
    )

    group_cells = F.transform(F.sequence(F.lit(0), F.col("n_parts") - 1), _cell_id)
    initial_probes_df = assigned_df.where("is_scout").select(
        "node", F.explode(group_cells).alias("cell")
    )
    singletons_df = assigned_df.withColumn("component", F.col("node"))
    links_df = materialise(
        _find_component_links(
            singletons_df, initial_probes_df, criteria, within_cells=True
        )
    )
    components_df = materialise(connected_components(links_df, "a", "b"))

    grouped = assigned_df.join(components_df, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    component_counts_df = grouped.groupBy("home").agg(
        F.count_distinct("component").alias("count")
    )
    if not component_counts_df.where(F.col("count") > SETS_PER_CELL).isEmpty():
        grouped = materialise_with_cleanup(
            spark, partial(_filter_linkable_sets, grouped, criteria.similarity)
        )
    probes_df = materialise_with_cleanup(spark, partial(_visits, grouped))
    if probes_df.isEmpty():
        return components_df
    new_links_df = materialise(
        _find_component_links(
            grouped, probes_df, criteria, within_cells=False
        ).distinct()
    )
    if new_links_df.isEmpty():
        return components_df
    return connected_components(
        components_df.toDF("a", "b").union(new_links_df), "a", "b"
    )


def _compute_prefixes(sets: DataFrame, threshold: int) -> DataFrame:
    """Return the ``prefix`` tokens and ``home`` key of each ``node`` with enough shared tokens.

    Tokens unique to one set sort first, so they only shorten the prefix. ``home`` is the smallest
    node id that has any of the remaining prefix tokens.
    """
    postings_df = sets.select("node", F.explode("signature").alias("token"))
    token_stats_df = postings_df.groupBy("token").agg(
        F.count("*").alias("count"), F.min("node").alias("head")
    )
    shared_df = materialise(token_stats_df.where(F.col("count") > 1))
    prefix = F.slice("tokens", 1, F.size("tokens") - threshold + 1)
    return (
        salted_join(
            postings_df,
            shared_df,
            ["token"],
            "inner",
            counts=shared_df,
            spread_by="node",
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token", "head"))).alias(
                "tokens"
            )
        )
        .where(F.size("tokens") >= threshold)
        .select(
            "node",
            prefix["token"].alias("prefix"),
            F.array_min(prefix["head"]).alias("home"),
        )
    )


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Hash-partition each ``home`` group into ``n_parts`` cells and sample its probe sets."""
    partitioned_df = _assign_partitions(sets, _compute_key_loads(sets, "home"), "home")
    is_sampled = (
        F.pmod(F.xxhash64("node", "home"), F.ceil(F.col("count") / NUM_PROBE_SETS)) == 0
    )
    is_probe_set = (F.col("n_parts") > 1) & is_sampled
    return partitioned_df.withColumns(
        {"cell": _cell_id(F.col("part")), "is_scout": is_probe_set}
    )


def _cell_id(part: Column) -> Column:
    return F.xxhash64("home", part)


def _compute_key_loads(sets: DataFrame, key: str) -> DataFrame:
    """Return each key's ``count`` of sets and the ``n_parts`` needed to fit them into tasks."""
    load_factor = F.greatest(
        F.count("*") / SETS_PER_CELL, F.sum("size") / MEMBERS_PER_CELL
    )
    return sets.groupBy(key).agg(
        F.count("*").alias("count"), F.ceil(load_factor).alias("n_parts")
    )


def _assign_partitions(sets: DataFrame, loads_df: DataFrame, key: str) -> DataFrame:
    joined_df = salted_join(
        sets, loads_df, [key], "inner", counts=loads_df, spread_by="node"
    )
    return joined_df.withColumn(
        "part", F.pmod(F.xxhash64(key, "node"), F.col("n_parts"))
    )


def _filter_linkable_sets(grouped: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep sets whose fraction of members shared with any other component meets ``similarity``."""
    members_df = grouped.select(
        "node", "component", F.explode("members").alias("member")
    )
    member_stats_df = members_df.groupBy("member").agg(
        F.count("*").alias("count"),
        (F.min("component") < F.max("component")).alias("is_shared"),
    )
    shared_df = materialise(member_stats_df.where("is_shared"))
    overlaps_df = (
        salted_join(
            members_df,
            shared_df,
            ["member"],
            "left_semi",
            counts=shared_df,
            spread_by="node",
        )
        .groupBy("node")
        .agg(F.count("*").alias("n_shared"))
    )
    meets_threshold = (
        F.col("n_shared") * similarity.denominator
        >= F.col("size") * similarity.numerator
    )
    return grouped.join(overlaps_df, "node").where(meets_threshold)


def _visits(grouped: DataFrame) -> DataFrame:
    """Return the (``node``, ``cell``) probes needed to resolve all prefix posting lists."""
    postings_df = materialise(grouped.select("node", "cell", "component", "prefix"))
    postings_df = postings_df.withColumn("token", F.explode("prefix")).drop("prefix")
    component_stats_df = postings_df.groupBy("token", "component").agg(
        F.count("*").alias("count"),
        F.min("cell").alias("low"),
        F.max("cell").alias("high"),
    )
    unresolved_df = materialise(
        component_stats_df.groupBy("token")
        .agg(
            F.sum("count").alias("count"),
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_unsettled"),
        )
        .where("is_unsettled")
    )
    entries_df = salted_join(
        postings_df,
        unresolved_df,
        ["token"],
        "inner",
        counts=unresolved_df,
        spread_by="node",
    )
    is_in_largest = F.col("component") == F.col("largest")
    target_cells_df = entries_df.groupBy("token", F.col("cell").alias("host")).agg(
        F.max(is_in_largest).alias("has_largest")
    )
    candidates_df = salted_join(
        entries_df.where(~is_in_largest),
        target_cells_df,
        ["token"],
        "inner",
        counts=unresolved_df,
        spread_by="node",
    )
    # When two sets could probe each other's cells, one direction is enough.
    target_cell, cell = F.col("host"), F.col("cell")
    is_needed = (target_cell < cell) | ((target_cell > cell) & F.col("has_largest"))
    return (
        candidates_df.where(is_needed)
        .select("node", target_cell.alias("cell"))
        .distinct()
    )


def _find_component_links(
    sets: DataFrame, probes_df: DataFrame, criteria: MatchCriteria, within_cells: bool
) -> DataFrame:
    """Find links between components ``a`` and ``b`` from probes and, optionally, within cells.

    To handle skew, a cell with many probes is replicated and the probes are split across replicas.
    """
    payload_cols = ["component", "signature", "members"]
    sized_probes_df = materialise(probes_df.join(sets.select("node", "size"), "node"))
    loads_df = _compute_key_loads(sized_probes_df, "cell")
    probe_side_df = _assign_partitions(sized_probes_df, loads_df, "cell").join(
        sets.select("node", *payload_cols), "node"
    )
    partition_ids = F.sequence(F.lit(0), F.coalesce("n_parts", F.lit(1)) - 1)
    build_side_df = sets.select("cell", *payload_cols).join(
        loads_df, "cell", "left" if within_cells else "inner"
    )
    combined_df = build_side_df.select(
        "cell",
        F.explode(partition_ids).alias("part"),
        F.lit(False).alias("is_guest"),
        *payload_cols,
    ).union(probe_side_df.select("cell", "part", F.lit(True), *payload_cols))
    search = partial(_search_partition, criteria=criteria, within_cells=within_cells)
    return map_groups(combined_df, ["cell", "part"], search, "a bigint, b bigint")


def _search_partition(
    cell: pa.Table, criteria: MatchCriteria, within_cells: bool
) -> dict[str, np.ndarray]:
    is_probe = cell["is_guest"].to_numpy()
    build_rows = np.flatnonzero(~is_probe)
    probe_rows = np.flatnonzero(is_probe)
    components = cell["component"].to_numpy()
    links = set()
    if len(build_rows) and len(cell) > 1:
        signatures, members = (
            [row.values.to_numpy() for row in cell[name]]
            for name in ("signature", "members")
        )
        index = SetIndex(
            [signatures[i] for i in build_rows],
            [members[i] for i in build_rows],
            criteria,
        )
        build_components = components[build_rows]
        if within_cells and cell["part"][0].as_py() == 0:
            links.update(
                (build_components[a], build_components[b])
                for a, b in index.spanning_links()
            )
        for i in probe_rows:
            matches = index.matches(
                signatures[i], members[i], among=build_components != components[i]
            )
            links.update(
                (components[i], component)
                for component in np.unique(build_components[matches])
            )
    endpoints = np.array(list(links), np.int64).reshape(-1, 2)
    return {"a": endpoints[:, 0], "b": endpoints[:, 1]}
