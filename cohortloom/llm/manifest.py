"""Merkle manifests of a corpus, with inclusion proofs for verifying rows.

Publish a manifest's root with a release. Anyone can then verify a single document against it with a
few dozen digests, and a copy of the corpus can be verified row by row.

Proofs are built by a recursive CTE over the stored nodes. Every row starts at its leaf and follows
the parent links, appending each sibling to its proof and hashing it into the row's running digest.
Each recursion step joins a whole tile (see ``merkle_tree``) and traverses the links within it, so a
billion leaves need four joins instead of thirty.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.quoting import quoted
from cohortloom.llm.merkle_tree import LEFT, RIGHT, ROOT_TILE, build_tree_nodes
from cohortloom.operators.joins import Lookup, salted_join
from cohortloom.operators.ordering import storage_position
from cohortloom.session import configured
from cohortloom.sources.locations import (
    Location,
    materialise,
    materialise_with_cleanup,
    released_scratch,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS_PER_STEP = 10

# All paths converge on the root, so the few upper tiles are hot join keys. They are broadcast if
# they fit. Otherwise each is replicated per slice of this many leaves, and the slice acts as a salt.
LEAVES_PER_SLICE = 1 << 14

_BYTES_PER_NODE = 64
_SUMMARY_FILE = "manifest.json"

# Spark caps recursion at a million rows or a hundred levels. This query always ends at the root.
_UNLIMITED_RECURSION_CONF = {
    "spark.sql.cteRecursionRowLimit": "-1",
    "spark.sql.cteRecursionLevelLimit": "-1",
}

_PROOF_PATH_SQL = f"""
    SELECT doc_id, leaf, slice, subroot, exit.tile, exit.slot,
           concat(proof, array_compact(rungs.sibling)) AS proof,
           concat(sides, array_join(rungs.side, '')) AS sides,
           aggregate(
               filter(rungs, rung -> rung.side IS NOT NULL),
               folded,
               (below, rung) -> unhex(sha2(lower(hex(CASE rung.side
                   WHEN '{LEFT}' THEN concat(rung.sibling, below)
                   WHEN '{RIGHT}' THEN concat(below, rung.sibling)
                   ELSE below
               END)), 256))
           ) AS folded
    FROM (
        SELECT doc_id, leaf, slice, proof, sides, folded, exit,
               coalesce(subroot, get(subroots, slot)) AS subroot, array(%(rungs)s) AS rungs
        FROM %(climbers)s JOIN %(tiles)s USING (%(keys)s)
    )
"""


@dataclass(frozen=True)
class Manifest:
    """A stored Merkle manifest.

    Attributes:
        root: The hex digest of the whole corpus, or None if the corpus was empty.
        fields: The columns hashed into each leaf.
    """

    folder: Location
    root: str | None
    fields: Sequence[str]
    levels_per_step: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        fields: Sequence[str] = FIELDS,
        group: str = "lang",
        levels_per_step: int = LEVELS_PER_STEP,
    ) -> Manifest:
        """Write a manifest of all rows to a new folder, with one subtree per value of ``group``.

        Duplicate rows become separate leaves. Null is a regular value, both as a group and in a
        field. Other columns are ignored. Digests do not depend on ``levels_per_step``.
        """
        if levels_per_step < 1:
            raise ValueError("a step must climb at least one level")
        target = Location(docs.sparkSession, str(folder))
        target.claim_folder()
        with released_scratch():
            leaves = _compute_row_digests(
                docs, fields, F.col(quoted(group)).alias("group")
            )
            build_tree_nodes(leaves, levels_per_step).write.parquet(
                (target / "nodes").path
            )
        root_row = (
            _read_nodes(target)
            .where(F.col("tile") == ROOT_TILE)
            .select(_to_hex(F.col("digest")))
            .first()
        )
        summary = {
            "root": root_row and root_row[0],
            "fields": [*fields],
            "levels_per_step": levels_per_step,
        }
        (target / _SUMMARY_FILE).write_text(json.dumps(summary))
        return cls(target, **summary)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        """Open an existing manifest. Its write must have completed."""
        source = Location(spark, str(folder))
        return cls(source, **json.loads((source / _SUMMARY_FILE).read_text()))

    @property
    def nodes(self) -> DataFrame:
        """All tree nodes, each with its ``digest``, ``sibling`` and ``parent`` address."""
        return _read_nodes(self.folder)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return, for each row, an inclusion proof of its leaf and whether the row is unchanged.

        A row is matched to the first leaf with identical content, falling back to the first with
        its ``doc_id``. ``leaf``, ``subroot``, ``root`` and ``siblings`` (ordered from the leaf up)
        are the recorded values. ``sides`` has one character per level, marking the sibling as left,
        right or absent. ``folded_root`` is the root recomputed from the row's current content and
        those siblings, and the row is ``verified`` if it equals the recorded root.

        A row that matches on neither content nor id has no proof and is not verified.
        """
        spark = docs.sparkSession
        with configured(spark, _UNLIMITED_RECURSION_CONF):
            proofs = materialise_with_cleanup(spark, partial(self._climbed, docs))
        root = F.lit(self.root).cast("string")
        computed_root = _to_hex(F.col("folded"))
        return proofs.select(
            "doc_id",
            _to_hex(F.col("leaf")).alias("leaf"),
            _to_hex(F.col("subroot")).alias("subroot"),
            root.alias("root"),
            F.transform("proof", _to_hex).alias("siblings"),
            "sides",
            computed_root.alias("folded_root"),
            F.coalesce(computed_root == root, F.lit(False)).alias("verified"),
        )

    def absent(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of each distinct recorded row missing from ``docs``."""
        recorded = self.nodes.where("is_leaf").select("doc_id", "digest").distinct()
        present = _compute_row_digests(docs, self.fields).select("digest").distinct()
        missing = recorded.join(present, "digest", "left_anti")
        return missing.select("doc_id", _to_hex(F.col("digest")).alias("leaf"))

    def _climbed(self, docs: DataFrame) -> DataFrame:
        located = materialise(self._located(_compute_row_digests(docs, self.fields)))
        start_rows = located.withColumns(
            {"subroot": F.lit(None).cast("binary"), "sides": F.lit("")}
        )
        tiles = materialise(self._tiles(), ["on_leaves"])
        upper_tiles, join_keys = _salt_hot_tiles(
            tiles.where(~F.col("on_leaves") & (F.col("tile") != ROOT_TILE))
        )

        slots = ["slot"]
        while len(slots) < self.levels_per_step:
            slots.append(f"get(parents, {slots[-1]})")
        levels_sql = ", ".join(
            f"named_struct('side', get(sibling_sides, {slot}), 'sibling', get(siblings, {slot}))"
            for slot in slots
        )
        anchor_sql = _PROOF_PATH_SQL % dict(
            rungs=levels_sql, climbers="{starts}", tiles="{all}", keys="tile"
        )
        recursive_sql = _PROOF_PATH_SQL % dict(
            rungs=levels_sql, climbers="climb", tiles="{upper}", keys=join_keys
        )
        complete_paths = docs.sparkSession.sql(
            f"WITH RECURSIVE climb AS ({anchor_sql} UNION ALL {recursive_sql})"
            f" SELECT * FROM climb WHERE tile = '{ROOT_TILE}'",
            starts=start_rows.withColumn("proof", F.array().cast("array<binary>")),
            all=tiles.hint("merge"),
            upper=upper_tiles,
        )
        # With a single group the subroot is the root, so no recursion step starts from it.
        subroot = F.coalesce("subroot", F.unhex(F.lit(self.root))).alias("subroot")
        proofs = complete_paths.select(
            "doc_id", "leaf", subroot, "proof", "sides", "folded"
        )
        unmatched = located.where(F.col("leaf").isNull()).select("doc_id")
        return proofs.unionByName(unmatched, allowMissingColumns=True)

    def _located(self, row_digests: DataFrame) -> DataFrame:
        """Return each row's digest as ``folded``, with the matching ``leaf`` and its address."""
        leaves = self.nodes.where("is_leaf")
        first_leaf = F.min(F.struct("first_leaf", "digest", "tile", "slot"))
        rows = row_digests.withColumn("copy", F.xxhash64(storage_position(row_digests)))
        for column in ("digest", "doc_id"):
            # Wrap the key in a struct to make the join null-safe.
            key = F.struct(column).alias("key")
            leaf_by_key = leaves.groupBy(key).agg(first_leaf.alias(f"by_{column}"))
            keyed = rows.withColumn("key", key)
            counts = row_digests.groupBy(key).count()
            rows = salted_join(
                keyed, leaf_by_key, ["key"], "left", counts=counts, spread_by="copy"
            )
        leaf = F.coalesce("by_digest", "by_doc_id")
        return rows.select(
            "doc_id",
            F.col("digest").alias("folded"),
            leaf["digest"].alias("leaf"),
            _slice_index(leaf["first_leaf"]).alias("slice"),
            leaf["tile"].alias("tile"),
            leaf["slot"].alias("slot"),
        )

    def _tiles(self) -> DataFrame:
        """Return each tile's nodes as slot-indexed arrays, its ``exit`` and its range of slices."""
        parent_in_tile = F.col("parent.tile") == F.col("tile")
        node = F.struct(
            "slot",
            F.when(parent_in_tile, F.col("parent.slot")).alias("parent"),
            "side",
            "sibling",
            F.when(F.col("is_subroot"), F.col("digest")).alias("subroot"),
        )
        exit_address = F.when(parent_in_tile, None).otherwise(
            F.coalesce("parent", F.struct("tile", "slot"))
        )
        tiles = self.nodes.groupBy("tile", "on_leaves").agg(
            F.sort_array(F.collect_list(node)).alias("nodes"),
            F.max(exit_address).alias("exit"),
            _slice_index(F.min("first_leaf")).alias("first"),
            _slice_index(F.max("last_leaf")).alias("last"),
        )
        return tiles.select(
            "tile",
            "exit",
            F.col("nodes.parent").alias("parents"),
            F.col("nodes.side").alias("sibling_sides"),
            F.col("nodes.sibling").alias("siblings"),
            F.array_compact("nodes.subroot").alias("subroots"),
            "first",
            "last",
            "on_leaves",
        )


def _salt_hot_tiles(tiles: DataFrame) -> tuple[DataFrame, str]:
    """Broadcast or salt hot tiles to avoid join skew, and return them with the join keys."""
    n_nodes = tiles.agg(F.sum(F.size("parents"))).first()[0] or 0
    if Lookup(tiles, ["tile"], n_bytes=n_nodes * _BYTES_PER_NODE).fits_broadcast:
        return F.broadcast(tiles), "tile"
    salted = tiles.withColumn("slice", F.explode(F.sequence("first", "last")))
    return salted.hint("merge"), "slice, tile"


def _read_nodes(folder: Location) -> DataFrame:
    return folder.spark.read.parquet((folder / "nodes").path)


def _compute_row_digests(
    docs: DataFrame, fields: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Materialise each row's ``doc_id`` and ``digest``. Length prefixes delimit the fields."""

    def encode_field(field: str) -> Column:
        value = F.col(quoted(field)).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
        )

    digest = F.unhex(F.sha2(F.concat(*map(encode_field, fields)), 256)).alias("digest")
    return materialise(
        docs.select(F.col("doc_id").cast("bigint"), digest, *extra_columns)
    )


def _slice_index(leaf_index: Column) -> Column:
    return F.floor(leaf_index / LEAVES_PER_SLICE)


def _to_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))
