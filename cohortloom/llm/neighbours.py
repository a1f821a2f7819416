"""Approximate maximum inner product search over balanced posting lists.

The method follows Chen et al., "SPANN" (2021). Centroids are fitted by balanced clustering of a
sample. Each vector is assigned to its nearest centroid's posting list, and boundary vectors are
replicated to a few more. A query traverses an in-memory centroid graph and probes the lists within
a distance ratio. The ratio is calibrated per search to reach a target recall against brute force.

For routing only, vectors are augmented with one dimension that equalises their norms, reducing
maximum inner product to nearest neighbour search (Bachrach et al., 2014). Scores are exact.

Adjacent lists are packed into *shards* of bounded size. An oversized list is hash-partitioned
across several shards, all of which are probed. Each task processes one shard and a bounded block of
its queries.

The sample size caps the number of centroids, so on large tables the lists grow with the row count.
Tasks then re-cluster each long list into *sublists* of the target size. A query scans only the
sublists within a second ratio, and scores each vector once per shard even if it is replicated.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.batches import arrow_schema, map_batches, map_groups
from cohortloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
    relative_neighbour_mask,
    squared_norms,
)
from cohortloom.llm.vectors import (
    TOP_K_SCHEMA,
    VectorBlock,
    to_matrix,
    rescore_top_k,
    top_k_candidate_mask,
    find_exact_neighbours,
    merge_top_k,
    filter_valid_vectors,
)
from cohortloom.operators.joins import Lookup
from cohortloom.sources.literal import literal_table
from cohortloom.sources.locations import materialise
from cohortloom.workers import ship_package

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_POSTING_COLUMNS = ("id", "variant", "vector", "list", "shard")
_INITIAL_RATIO = 1.1
_RATIO_BISECTION_STEPS = 5
_ROUNDING_MARGIN = 1.001
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class IndexSettings:
    """Index layout settings. Sampling only affects the centroids; every vector is indexed."""

    # Maximum ``k`` that a search may request.
    max_neighbours: int = 20
    # Maximum total components (vectors x dimensions) in the distinct sample used to fit centroids.
    sample_values: int = 1 << 23
    # Target vectors per list, provided the sample has ``sample_per_list`` vectors for each list.
    vectors_per_list: int = 32
    sample_per_list: int = 8
    # Lists with more postings than this are split into sublists.
    longest_list: int = 256
    # Maximum lists per vector. A vector is assigned to lists within ``border_ratio`` of its minimum
    # squared distance, or within ``replica_ratio`` if they pass the relative neighbourhood rule.
    replicas: int = 4
    border_ratio: float = 1.02
    replica_ratio: float = 1.25
    # Per-task size limits. When lists are longer, shard capacity grows to fit one, up to
    # ``shard_values`` components.
    shard_postings: int = 4096
    shard_values: int = 1 << 22
    block_queries: int = 4096


class PruningSettings(NamedTuple):
    """Search radii, as ratios of the query's squared distance to its second nearest centroid."""

    lists: float
    sublists: float = math.inf


@dataclass(frozen=True, eq=False)
class _RoutingSpace:
    """Maps vectors and queries onto the unit sphere used for routing."""

    width: int
    longest: float

    def points(self, vectors: pa.Array) -> np.ndarray:
        scaled = to_matrix(vectors, self.width) / self.longest
        extra_dim = np.sqrt((1 - np.einsum("ij,ij->i", scaled, scaled)).clip(0))
        return np.column_stack([scaled, extra_dim]).astype(np.float32)

    def directions(self, queries: pa.Array) -> np.ndarray:
        matrix = to_matrix(queries, self.width)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        scaled = matrix / np.where(norms > 0, norms, 1)
        return np.column_stack([scaled, np.zeros(len(scaled))]).astype(np.float32)


@dataclass(frozen=True, eq=False)
class _Router:
    """Routing metadata sent to every task: the centroids, and each list's size and shards."""

    space: _RoutingSpace
    graph: CentroidGraph
    sizes: np.ndarray
    shards: list[range]
    min_postings: int

    def lists_for(self, direction: np.ndarray, ratio: float) -> list[int]:
        """Return the lists within ``ratio``, widening it until they hold ``min_postings``."""
        while True:
            list_ids = self.graph.within_ratio(direction, ratio)
            if self.sizes[list_ids].sum() >= self.min_postings or len(list_ids) == len(
                self.sizes
            ):
                return list_ids.tolist()
            ratio = max(ratio * ratio, _INITIAL_RATIO)

    def yardstick(self, direction: np.ndarray, list_ids: list[int]) -> float:
        """Return the squared distance to the second nearest centroid among ``list_ids``."""
        distances = np.sort(squared_norms(self.graph.centroids[list_ids] - direction))
        return max(float(distances[:2][-1]), float(np.finfo(np.float32).tiny))

    def route(
        self, batches: Iterator[pa.RecordBatch], pruning: PruningSettings
    ) -> Iterator[Mapping[str, Any]]:
        """Yield batches with one row per (query, shard) pair and the lists to probe there."""
        for batch in batches:
            for offset in range(0, len(batch), _QUERY_BATCH_SIZE):
                queries = batch[offset : offset + _QUERY_BATCH_SIZE]
                probes = defaultdict(list)
                radii = np.empty(len(queries))
                for row, direction in enumerate(
                    self.space.directions(queries["vector"])
                ):
                    list_ids = self.lists_for(direction, pruning.lists)
                    radii[row] = pruning.sublists * self.yardstick(direction, list_ids)
                    for list_id in list_ids:
                        for shard in self.shards[list_id]:
                            probes[row, shard].append(list_id)
                rows, shards = map(list, zip(*probes))
                columns = dict(zip(queries.column_names, queries.take(rows).columns))
                yield dict(
                    columns, shard=shards, lists=[*probes.values()], reach=radii[rows]
                )


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An index of distinct ``vectors`` (with ``ids`` and ``lists``), their postings and a router.

    Postings in a split list also carry their ``sublist`` and its centroid, ``centre``.
    """

    settings: IndexSettings
    vectors: DataFrame
    postings: DataFrame
    router: _Router

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex | None:
        """Build an index from ``vec_id`` and ``embedding``, or return None if no row is valid."""
        distinct_df = materialise(
            _deduplicate_vectors(embeddings, settings.max_neighbours)
        )
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        n_vectors, n_dims, max_norm = distinct_df.agg(
            F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
        ).first()
        if not n_vectors:
            return None
        space = _RoutingSpace(n_dims, max_norm)
        sample = _sample_vectors(
            distinct_df, n_vectors, max(1, settings.sample_values // n_dims)
        )
        n_lists = min(
            n_vectors // settings.vectors_per_list,
            len(sample) // settings.sample_per_list,
        )
        centroids = fit_balanced_centroids(
            space.points(sample["vector"]), max(1, n_lists)
        )

        @F.arrow_udf("array<int>")
        def assign_lists(vectors: pa.Array) -> pa.Array:
            points = space.points(vectors)
            list_ids, distances = find_nearest_centroids(
                points, centroids, settings.replicas
            )
            is_relative_neighbour = relative_neighbour_mask(
                centroids, list_ids, distances
            )
            ratios = np.where(
                is_relative_neighbour, settings.replica_ratio, settings.border_ratio
            )
            is_assigned = distances <= ratios * distances[:, :1]
            offsets = np.append(0, is_assigned.sum(axis=1).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, list_ids[is_assigned])

        ship_package(embeddings.sparkSession)
        assigned_df = materialise(
            distinct_df.withColumn("lists", assign_lists("vector"))
        )
        entries_df = assigned_df.select(
            F.explode("lists").alias("list"), F.size("ids").alias("n")
        )
        size_by_list = dict(entries_df.groupBy("list").sum("n").collect())
        sizes = [size_by_list.get(list_id, 0) for list_id in range(len(centroids))]
        adaptive_capacity = min(
            2 * sum(sizes) // len(sizes), settings.shard_values // n_dims
        )
        router = _Router(
            space,
            CentroidGraph.over(centroids),
            np.array(sizes),
            _pack(sizes, max(settings.shard_postings, adaptive_capacity)),
            min_postings=(settings.max_neighbours + 1) * settings.replicas,
        )
        return cls(
            settings, assigned_df, _postings(assigned_df, router, settings), router
        )

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float, n_trials: int
    ) -> tuple[PruningSettings, float]:
        """Return the tightest pruning that reaches the target recall, and the measured recall.

        Ground truth is computed by brute force for up to ``n_trials`` distinct queries. A true
        neighbour is found if and only if one of its lists is probed, so ratios can be evaluated in
        memory. If any neighbour is in a sublist, half the miss budget goes to sublist pruning.
        """
        distinct_df = (
            filter_valid_vectors(queries)
            .groupBy("variant", "vector")
            .agg(F.min("id").alias("id"))
        )
        trials = distinct_df.orderBy("variant").limit(n_trials).toArrow()
        if not len(trials):
            return PruningSettings(1.0), 1.0
        exact_df = find_exact_neighbours(
            _explode_ids(self.vectors), trials, k, self.router.space.width
        )
        ground_truth = {
            variant: defaultdict(list) for variant in trials["variant"].to_pylist()
        }
        neighbour_keys_df = exact_df.select(
            "query_variant", F.col("vec_id").alias("id"), "variant"
        )
        matched_df = self.postings.join(
            F.broadcast(neighbour_keys_df), ["id", "variant"]
        )
        for posting in matched_df.drop("vector").collect():
            ground_truth[posting.query_variant][posting.id, posting.variant].append(
                posting
            )
        directions = self.router.space.directions(trials["vector"])

        def compute_sublist_ratios(ratio: float) -> np.ndarray:
            """Return the minimum sublist ratio to find each true neighbour at this list ratio."""
            min_ratios = []
            for direction, neighbours in zip(directions, ground_truth.values()):
                list_ids = self.router.lists_for(direction, ratio)
                probed, base_distance = set(list_ids), self.router.yardstick(
                    direction, list_ids
                )
                for replicas in neighbours.values():
                    centres = [
                        p.centre or direction for p in replicas if p.list in probed
                    ]
                    distances = (
                        np.square(centre - direction).sum() for centre in centres
                    )
                    min_ratios.append(min(distances, default=math.inf) / base_distance)
            return np.sort(min_ratios or [0.0])

        def measure_recall(ratio: float) -> float:
            return np.isfinite(compute_sublist_ratios(ratio)).mean()

        has_sublists = any(
            p.centre
            for n in ground_truth.values()
            for replicas in n.values()
            for p in replicas
        )
        list_target = (1 + target_recall) / 2 if has_sublists else target_recall
        low, high = 1.0, _INITIAL_RATIO
        while measure_recall(high) < list_target:
            low, high = high, high * high
        for _ in range(_RATIO_BISECTION_STEPS):
            mid = math.sqrt(low * high)
            low, high = (mid, high) if measure_recall(mid) < list_target else (low, mid)
        min_ratios = compute_sublist_ratios(high)
        cutoff = math.ceil(target_recall * len(min_ratios)) - 1
        sublist_ratio = (
            float(min_ratios[cutoff]) * _ROUNDING_MARGIN if has_sublists else math.inf
        )
        return PruningSettings(high, sublist_ratio), float(
            np.mean(min_ratios <= sublist_ratio)
        )

    def visits(self, queries: DataFrame, pruning: PruningSettings) -> DataFrame:
        """Return a row per query and probed ``shard``, with ``lists`` and the radius ``reach``."""
        valid_df = filter_valid_vectors(queries)
        ddl = f"{valid_df.schema.toDDL()}, shard int, lists array<int>, reach double"
        return map_batches(valid_df, partial(self.router.route, pruning=pruning), ddl)

    def search(self, queries: DataFrame, k: int, pruning: PruningSettings) -> DataFrame:
        """Return each query's top ``k`` after pruning; see ``find_nearest_neighbours``."""
        if k > self.settings.max_neighbours:
            raise ValueError(
                f"this index has at most {self.settings.max_neighbours} neighbours"
            )
        probes_df = materialise(self.visits(queries, pruning))
        n_blocks = F.ceil(F.count("*") / self.settings.block_queries).cast("int")
        block_counts = Lookup(
            materialise(probes_df.groupBy("shard").agg(n_blocks.alias("n"))), ["shard"]
        )
        probes_df = block_counts.join_to(probes_df, "inner", spread_by="id").withColumn(
            "block", F.pmod(F.hash("id", "variant"), F.col("n"))
        )
        postings_df = block_counts.join_to(
            self.postings.drop("centre"), "inner", spread_by="id"
        ).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        space = self.router.space
        min_postings = self.router.min_postings
        schema = arrow_schema(TOP_K_SCHEMA)

        def search_shard(probes: pa.Table, postings: pa.Table) -> pa.Table:
            if not (len(probes) and len(postings)):
                return schema.empty_table()
            return pa.table(
                Shard(postings, space, min_postings).search(probes, k), schema
            )

        left, right = (
            df.drop("n").groupBy("shard", "block") for df in (probes_df, postings_df)
        )
        shard_top_k_df = left.cogroup(right).applyInArrow(search_shard, TOP_K_SCHEMA)
        return merge_top_k(shard_top_k_df, k, self.router.shards[-1].stop).drop(
            "query_variant", "variant"
        )


class Shard:
    """One shard's postings, held in memory within a task."""

    def __init__(self, postings: pa.Table, space: _RoutingSpace, min_postings: int):
        self._space = space
        self._min_postings = min_postings
        vector_rows, self._vector_of = _factorise_keys(
            postings["id"], postings["variant"]
        )
        self._vectors = VectorBlock(postings.take(vector_rows), space.width)
        # Treat an unsplit list as a single sublist.
        sublist_rows, self._sublist_of = _factorise_keys(
            postings["list"], postings["sublist"].fill_null(0)
        )
        self._lists = postings["list"].to_numpy()[sublist_rows]
        self._is_whole = postings["sublist"].is_null().to_numpy()[sublist_rows]
        self._sizes = np.bincount(self._sublist_of)
        self._centres = _group_means(space.points(postings["vector"]), self._sublist_of)

    def search(self, probes: pa.Table, k: int) -> dict[str, Any]:
        """Return each query's top ``k`` in this shard as ``TOP_K_SCHEMA`` columns."""
        queries = VectorBlock(probes, self._space.width)
        vectors = self._vectors
        matches = []
        score_bounds = queries.lengths * vectors.lengths.max()
        for row, indices in enumerate(self.candidates(probes)):
            indices = indices[vectors.ids[indices] != queries.ids[row]]
            if len(indices):
                scores = vectors.matrix[indices] @ queries.matrix[row]
                indices = indices[
                    top_k_candidate_mask(
                        scores, k, score_bounds[row], self._space.width
                    )
                ]
            matches.append(indices)
        rows = np.repeat(
            np.arange(len(matches)), [len(query_matches) for query_matches in matches]
        )
        shard = probes["shard"][0].as_py()
        return rescore_top_k(queries, vectors, rows, np.concatenate(matches), k, shard)

    def candidates(self, probes: pa.Table) -> Iterator[np.ndarray]:
        """Yield the indices of the vectors to score for each probe.

        Split lists contribute their sublists within the search radius, plus the nearest ones
        needed to reach ``min_postings``.
        """
        directions = self._space.directions(probes["vector"])
        radii = probes["reach"].to_numpy()
        for list_ids, direction, radius in zip(probes["lists"], directions, radii):
            is_selected = np.isin(self._lists, list_ids.values.to_numpy(), kind="table")
            if len(sublist_ids := np.flatnonzero(is_selected & ~self._is_whole)):
                distances = squared_norms(self._centres[sublist_ids] - direction)
                order = np.argsort(distances)
                sizes = self._sizes[sublist_ids[order]]
                is_required = np.cumsum(sizes) - sizes < self._min_postings
                is_selected[sublist_ids[order]] = is_required | (
                    distances[order] <= radius
                )
            is_candidate = np.zeros(len(self._vectors.ids), bool)
            is_candidate[self._vector_of[is_selected[self._sublist_of]]] = True
            yield np.flatnonzero(is_candidate)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    target_recall: float = 0.96,
    n_trials: int = 256,
    settings: IndexSettings | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need ``vec_id`` and
    ``embedding``; other columns are ignored. A query never matches its own id, and ties are broken
    by the smaller id. Rows with a null id are dropped, as are vectors that are null, zero, or have
    a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows count once, but
    different vectors that share an id are treated separately, both as queries and as neighbours.
    If either input has no valid rows, the result is empty.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("the target recall must be above 0 and at most 1")
    index = VectorIndex.build(embeddings, settings or IndexSettings(max_neighbours=k))
    if index is None:
        return literal_table(embeddings.sparkSession, [], _RESULT_SCHEMA)
    pruning, recall = index.calibrate(queries, k, target_recall, n_trials)
    log.info(
        "ratios %.3f and %.3f give a recall of %.3f against brute force",
        *pruning,
        recall,
    )
    return index.search(queries, k, pruning)


def _deduplicate_vectors(embeddings: DataFrame, max_neighbours: int) -> DataFrame:
    """Return one row per distinct vector, with its smallest ``ids``.

    Duplicates have equal scores and ties go to the smaller id, so only ``max_neighbours`` ids plus
    one for the query itself are needed. Spark applies this limit both before and after the shuffle.
    """
    duplicates_window = Window.partitionBy("variant", "vector").orderBy("id")
    return (
        filter_valid_vectors(embeddings)
        .withColumn("no", F.dense_rank().over(duplicates_window))
        .where(F.col("no") <= max_neighbours + 1)
        .groupBy("variant", "vector")
        .agg(F.collect_set("id").alias("ids"))
    )


def _sample_vectors(vectors: DataFrame, n_vectors: int, sample_size: int) -> pa.Table:
    """Return a deterministic sample of up to ``sample_size`` vectors, chosen and sorted by hash."""
    is_sampled = F.pmod("variant", n_vectors) < 1.25 * sample_size + 64
    sample = vectors.where(is_sampled).select("variant", "vector").toArrow()
    return sample.sort_by("variant")[:sample_size]


def _pack(sizes: list[int], capacity: int) -> list[range]:
    """Assign lists to shards. Consecutive small lists share one; oversized lists span several."""
    shard_ranges, n_shards, remaining = [], 0, 0
    for size in sizes:
        if size > remaining:
            n_new = math.ceil(size / capacity)
            n_shards = n_shards + n_new
            remaining = max(size, capacity)
        remaining -= size
        shard_ranges.append(range(n_shards - math.ceil(size / capacity), n_shards))
    return shard_ranges


def _explode_ids(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("id", F.explode("ids")).drop("ids")


def _postings(
    vectors: DataFrame, router: _Router, settings: IndexSettings
) -> DataFrame:
    layout_df = literal_table(
        vectors.sparkSession,
        (
            (list_id, shards.start, len(shards), size > settings.longest_list)
            for list_id, (shards, size) in enumerate(
                zip(router.shards, router.sizes.tolist())
            )
        ),
        "list int, first int, n_shards int, is_long boolean",
    )
    postings_df = (
        _explode_ids(vectors)
        .withColumn("list", F.explode("lists"))
        .join(F.broadcast(layout_df), "list")
        .withColumn(
            "shard", F.col("first") + F.pmod(F.hash("id", "variant"), F.col("n_shards"))
        )
    )
    long_df, short_df = (
        postings_df.where(cond).select(*_POSTING_COLUMNS)
        for cond in ("is_long", "NOT is_long")
    )
    short_df = short_df.selectExpr(
        "*", "int(NULL) AS sublist", "CAST(NULL AS array<float>) AS centre"
    )
    if router.sizes.max() <= settings.longest_list:
        return short_df
    split_list = partial(
        _split_posting_list, space=router.space, length=settings.vectors_per_list
    )
    split_df = map_groups(
        long_df, ["shard", "list"], split_list, short_df.schema.toDDL()
    )
    return short_df.union(materialise(split_df))


def _split_posting_list(
    postings: pa.Table, space: _RoutingSpace, length: int
) -> dict[str, Any]:
    """Cluster the postings of one (shard, list) group into sublists of about ``length`` rows."""
    postings = postings.sort_by([("variant", "ascending"), ("id", "ascending")])
    points = space.points(postings["vector"])
    centroids = fit_balanced_centroids(points, max(1, len(points) // length))
    _, sublists = _factorise_keys(find_nearest_centroids(points, centroids, 1)[0][:, 0])
    centres = list(_group_means(points, sublists)[sublists])
    return {name: postings[name] for name in _POSTING_COLUMNS} | {
        "sublist": sublists,
        "centre": centres,
    }


def _factorise_keys(
    *keys: np.ndarray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct key, and each row's integer key code."""
    unique_result = np.unique(
        np.column_stack(keys), axis=0, return_index=True, return_inverse=True
    )
    return unique_result[1], unique_result[2].ravel()


def _group_means(points: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    sizes = np.bincount(group_ids)
    sums = np.add.reduceat(points[np.argsort(group_ids)], np.cumsum(sizes) - sizes)
    return (sums / sizes[:, None]).astype(points.dtype)
