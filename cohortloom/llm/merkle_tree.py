"""Build a Merkle tree as a DataFrame of nodes, each linked to its parent.

Each group of leaves has its own tree, whose top node is the group's *subroot*. The subroots form
the bottom level of a top-level tree, whose top node is the *root*. A parent is the SHA-256 of the
hex digests of its two children, or of its only child at the end of an odd-sized level.

Several levels are built per shuffle. A *tile* is the part of a tree above ``2 ** height``
consecutive nodes of a level, and is built by a single task. A node's address is its tile and its
*slot* within that tile.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import map_groups
from cohortloom.operators.joins import Lookup, union_all
from cohortloom.operators.ordering import storage_position, with_exclusive_prefix_sum
from cohortloom.sources.locations import materialise

ROOT_TILE = "root"

# The side on which a node's sibling lies.
LEFT, RIGHT, NONE = "L", "R", "-"

# Columns a node has before it is assigned to a tile. Leaf indices are global across groups.
_NODE_COLUMNS = {
    "digest": "binary",
    "first_leaf": "bigint",
    "last_leaf": "bigint",
    "doc_id": "bigint",
    "is_leaf": "boolean",
    "is_subroot": "boolean",
}
# Columns added when the tile is built. A tile is ``on_leaves`` if it has no child tiles.
_LINK_COLUMNS = {
    "tile": "string",
    "slot": "int",
    "parent": "struct<tile: string, slot: int>",
    "sibling": "binary",
    "side": "string",
    "on_leaves": "boolean",
}
# Location of a node that has no parent yet: its tree, its index in its level and the level's width.
_POSITION_COLUMNS = {"tree": "bigint", "position": "bigint", "width": "bigint"}

_COLUMNS = _NODE_COLUMNS | _LINK_COLUMNS | _POSITION_COLUMNS
_TILE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
_TOP_TREE_ID = -1
_ROOT_ADDRESS = {"tile": ROOT_TILE, "slot": 0}


def build_tree_nodes(leaves: DataFrame, height: int) -> DataFrame:
    """Build all nodes from materialised ``leaves`` with ``group``, ``doc_id`` and ``digest``.

    Groups are sorted ascending, nulls first. Within a group, leaves are sorted by ``doc_id``, nulls
    last, and then by digest. Empty input produces no nodes.
    """
    positioned_leaves, n_groups = _assign_leaf_positions(leaves)
    group_nodes, subroots = _build_trees(
        positioned_leaves, height, ends_at_root=n_groups == 1
    )
    subroot_level = subroots.withColumns(
        {
            "position": F.col("tree"),
            "tree": F.lit(_TOP_TREE_ID).cast("bigint"),
            "width": F.lit(n_groups).cast("bigint"),
            "is_subroot": F.lit(True),
        }
    )
    top_nodes, root = _build_trees(subroot_level, height, ends_at_root=True)
    links = _ROOT_ADDRESS | {"on_leaves": False}
    root = root.withColumns(
        {
            name: F.lit(links.get(name)).cast(_LINK_COLUMNS[name])
            for name in _LINK_COLUMNS
        }
    )
    return union_all(
        nodes.select(*_LINK_COLUMNS, *_NODE_COLUMNS)
        for nodes in (*group_nodes, *top_nodes, root)
    )


def _assign_leaf_positions(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Return the leaves with their positions in their group's tree, and the number of groups."""
    # The struct makes the key null-safe. Hashing the storage position spreads out exact duplicates.
    keyed = leaves.withColumns(
        {"group": F.struct("group"), "copy": F.xxhash64(storage_position(leaves))}
    )
    sort_keys = ["group", F.asc_nulls_last("doc_id"), "digest", "copy"]
    numbered = materialise(
        with_exclusive_prefix_sum(keyed, "first_leaf", F.lit(1), sort_keys).drop("copy")
    )
    groups = numbered.groupBy("group").agg(
        F.min("first_leaf").alias("start"), F.count("*").alias("width")
    )
    trees = Lookup(
        materialise(with_exclusive_prefix_sum(groups, "tree", F.lit(1), ["start"])),
        ["group"],
    )
    positioned = trees.join_to(numbered, "inner", spread_by="first_leaf").withColumns(
        {
            "position": F.col("first_leaf") - F.col("start"),
            "last_leaf": F.col("first_leaf"),
            "is_leaf": F.lit(True),
            "is_subroot": F.lit(False),
        }
    )
    return positioned.select(*_NODE_COLUMNS, *_POSITION_COLUMNS), trees.rows.count()


def _build_trees(
    level: DataFrame, height: int, ends_at_root: bool
) -> tuple[list[DataFrame], DataFrame]:
    """Build trees bottom-up, returning the linked nodes of each tier and each tree's root."""
    linked_nodes, roots = [], []
    for tier in count():
        roots.append(level.where(F.col("width") == 1))
        pending = level.where(F.col("width") > 1)
        if pending.isEmpty():
            return linked_nodes, union_all(roots)
        pending = pending.withColumn("tile_no", F.shiftright("position", height))
        build_tile = partial(
            _build_tile, tier=tier, height=height, ends_at_root=ends_at_root
        )
        tier_nodes = materialise(
            map_groups(pending, ["tree", "tile_no"], build_tile, _TILE_SCHEMA)
        )
        linked_nodes.append(tier_nodes.where(F.col("tile").isNotNull()))
        level = tier_nodes.where(F.col("tile").isNull()).select(
            *_NODE_COLUMNS, *_POSITION_COLUMNS
        )


def _build_tile(
    lowest: pa.Table, tier: int, height: int, ends_at_root: bool
) -> dict[str, list]:
    """Build a tile's nodes, plus their common ancestor above the tile, which has no address yet."""
    level = lowest.sort_by("position").to_pylist()
    tree, tile_index, width = (level[0][name] for name in ("tree", "tile_no", "width"))
    tile = _node_address(tree, tier, level[0]["position"], height)["tile"]
    tile_fields = {"tile": tile, "on_leaves": tier == 0 and tree != _TOP_TREE_ID}

    nodes: list[dict[str, Any]] = []
    for _ in range(min(height, (width - 1).bit_length())):
        sibling_groups = [level[start : start + 2] for start in range(0, len(level), 2)]
        for parent_slot, children in enumerate(sibling_groups, len(nodes) + len(level)):
            parent = {"tile": tile, "slot": parent_slot}
            for node, (side, sibling) in zip(children, _get_siblings(children)):
                links = {
                    "slot": len(nodes),
                    "parent": parent,
                    "side": side,
                    "sibling": sibling,
                }
                nodes.append(node | tile_fields | links)
        level, width = [_build_parent_node(children) for children in sibling_groups], (
            width + 1
        ) // 2

    # The last parent lies outside this tile, so update its address in place.
    if width > 1:
        parent.update(_node_address(tree, tier + 1, tile_index, height))
    else:
        parent.update(
            _ROOT_ADDRESS
            if ends_at_root
            else _node_address(_TOP_TREE_ID, 0, tree, height)
        )
    ancestor = level[0] | {"tree": tree, "position": tile_index, "width": width}
    return {name: [node.get(name) for node in (*nodes, ancestor)] for name in _COLUMNS}


def _node_address(tree: int, tier: int, position: int, height: int) -> dict[str, Any]:
    """Return the address of a node on the bottom level of a tier of tiles."""
    tile_index, slot = divmod(position, 1 << height)
    return {"tile": f"{tree}.{tier}.{tile_index}", "slot": slot}


def _get_siblings(children: list[dict[str, Any]]) -> list[tuple[str, bytes | None]]:
    if len(children) == 1:
        return [(NONE, None)]
    return [(RIGHT, children[1]["digest"]), (LEFT, children[0]["digest"])]


def _build_parent_node(children: list[dict[str, Any]]) -> dict[str, Any]:
    return {
        "digest": sha256(
            "".join(node["digest"].hex() for node in children).encode()
        ).digest(),
        "first_leaf": children[0]["first_leaf"],
        "last_leaf": children[-1]["last_leaf"],
        "is_leaf": False,
        "is_subroot": False,
    }
