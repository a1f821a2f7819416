"""Tests for approximate nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from cohortloom.llm import jobs, vectors
from cohortloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from cohortloom.llm.neighbours import (
    IndexSettings,
    Shard,
    VectorIndex,
    find_nearest_neighbours,
)
from tests.llm.made_up import make_documents_df, read_sample_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], float)
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1]
        top_k = [pos for pos in np.lexsort((ids, -scores)) if ids[pos] != query_id][:k]
        for rank, pos in enumerate(top_k, 1):
            yield query_id, rank, ids[pos], scores[pos]


def recall(actual, expected):
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    actual, expected = (
        {(row[0], *row[2:]) for row in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def make_clustered_vectors(n_vectors):
    """Generate vectors around 40 centres of varying norm; every third vector is identical."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 12)) * rng.uniform(0.8, 1.2, (40, 1))
    points = centres[rng.integers(40, size=n_vectors)] + rng.normal(
        0, 0.2, (n_vectors, 12)
    )
    points[::3] = 1.5 * points[0]
    return list(enumerate(points.astype(np.float32).tolist()))


def test_recall_is_high_with_few_lists_probed(spark):
    rows = make_clustered_vectors(6_000)
    embeddings = make_documents_df(spark, rows, VECTORS_SCHEMA)
    queries = embeddings.where(F.col("vec_id") % 10 == 0)
    index = VectorIndex.build(
        embeddings, IndexSettings(max_neighbours=10, sample_values=24_000)
    )
    pruning, measured_recall = index.calibrate(
        queries, 10, target_recall=0.96, n_trials=200
    )
    actual = index.search(queries, 10, pruning).collect()
    assert measured_recall >= 0.96
    assert recall(actual, list(brute_force(rows, range(0, 6_000, 10), 10))) > 0.93

    router = index.router
    lists = [row.lists for row in index.vectors.collect()]
    directions = router.space.directions(queries.toArrow()["embedding"])
    probe_counts = [
        len(router.lists_for(direction, pruning.lists)) for direction in directions
    ]
    assert np.mean(probe_counts) < len(router.sizes) / 8
    assert len(lists) == 4_001 and {1, 2} <= set(map(len, lists)) <= {1, 2, 3, 4}


def measure_search_cost(index, queries, pruning):
    """Return the number of rows shuffled and dot products computed by a search."""
    probes = index.visits(queries, pruning).toArrow()
    postings = index.postings.toArrow()
    n_dot_products = 0
    for shard_id in pc.unique(probes["shard"]):
        shard_probes, shard_postings = (
            rows.filter(pc.field("shard") == shard_id) for rows in (probes, postings)
        )
        shard = Shard(shard_postings, index.router.space, index.router.min_postings)
        n_dot_products += sum(map(len, shard.candidates(shard_probes)))
    return len(probes) + len(postings), n_dot_products


def test_sublists_grow_in_count_not_size_beyond_sample_limit(spark):
    settings = IndexSettings(max_neighbours=5, sample_values=768, longest_list=64)
    metrics = []
    for n_vectors in (3_000, 12_000):
        embeddings = make_documents_df(
            spark, rows := make_clustered_vectors(n_vectors), VECTORS_SCHEMA
        )
        queries = embeddings.where("vec_id % 30 = 1")
        index = VectorIndex.build(embeddings, settings)
        pruning, _ = index.calibrate(queries, 5, target_recall=0.96, n_trials=200)
        expected = list(brute_force(rows, range(1, n_vectors, 30), 5))
        assert recall(index.search(queries, 5, pruning).collect(), expected) > 0.93
        assert len(index.router.sizes) == 8
        n_sublists = (
            index.postings.select("shard", "list", "sublist").distinct().count()
        )
        metrics.append((n_sublists, *measure_search_cost(index, queries, pruning)))
    sublist_growth, shuffle_growth, _ = np.divide(*reversed(metrics))
    assert 3.5 < sublist_growth < 4.8 and shuffle_growth < 4.5
    assert (
        metrics[-1][-1]
        < measure_search_cost(index, queries, pruning._replace(sublists=np.inf))[-1] / 2
    )


def test_near_uniform_vectors_need_fewer_dot_products_than_brute_force(
    spark, sample_dir
):
    embeddings = jobs.read_table(spark, sample_dir, "embeddings")
    queries = embeddings.where("vec_id % 20 = 0")
    index = VectorIndex.build(embeddings)
    pruning, _ = index.calibrate(queries, 20, target_recall=0.9, n_trials=256)
    assert (
        measure_search_cost(index, queries, pruning)[1]
        < 0.85 * embeddings.count() * queries.count()
    )


@pytest.mark.usefixtures("as_if_huge")
def test_matches_brute_force_with_split_lists_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PARTS_MERGED_AT_ONCE", 4)
    rows = make_clustered_vectors(400)
    embeddings = make_documents_df(spark, rows, VECTORS_SCHEMA)
    settings = IndexSettings(
        max_neighbours=5, shard_postings=16, shard_values=0, block_queries=20
    )
    queries = embeddings.where("vec_id < 60")
    actual = find_nearest_neighbours(
        embeddings, queries, 5, target_recall=1, settings=settings
    )
    assert sorted(actual.collect()) == list(brute_force(rows, range(60), 5))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [0, 2]),
        (3, [0, 2]),
        (4, [-3]),
        (None, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    embeddings = make_documents_df(
        spark, [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    )
    actual = find_nearest_neighbours(
        embeddings, embeddings.where("vec_id <> 3 OR vec_id IS NULL")
    )
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(actual.collect()) == [
        *[(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, -3.0)],
        *[(2, 1, 3, 4.0), (2, 2, 1, 0.0), (2, 3, 4, 0.0)],
        *[(4, 1, 2, 0.0), (4, 2, 3, 0.0), (4, 3, 1, -3.0)],
    ]


def test_returns_no_neighbours_for_empty_input_or_single_vector(spark):
    single_row = make_documents_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for embeddings, queries in (
        (single_row.limit(0), single_row),
        (single_row, single_row.limit(0)),
        (single_row, single_row),
    ):
        assert find_nearest_neighbours(embeddings, queries).collect() == []


def test_clusters_are_balanced_and_graph_finds_nearby_centroids():
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(size=(4_000, 4)), rng.normal(9, 0.1, (4_000, 4))])
    centroids = fit_balanced_centroids(points, 400)
    sizes = np.bincount(find_nearest_centroids(points, centroids, 1)[0][:, 0])
    assert len(centroids) == 400 and sizes.max() < 50

    graph = CentroidGraph.over(centroids)
    for point in points[::100]:
        distances = ((centroids - point) ** 2).sum(axis=1)
        expected = np.flatnonzero(distances <= 2 * np.sort(distances)[1])
        assert sorted(graph.within_ratio(point, 2)) == expected.tolist()


def test_job_meets_recall_threshold_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    expected = list(
        brute_force(rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20)
    )
    assert recall(jobs.search_embeddings(spark, sample_dir).collect(), expected) >= 0.95
