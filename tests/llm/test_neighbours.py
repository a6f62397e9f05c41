"""Tests for the vector index against brute-force nearest neighbour search."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    create_df,
    get_executed_plan,
    stored,
    with_conflicting_columns,
)
from triptych.llm import queries
from triptych.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from triptych.llm.neighbours import (
    BLOCK_ROWS,
    REPLICAS,
    build_index,
    load_index,
    save_index,
    search,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def measure_recall(result_df, vectors):
    """Validate the ranks and distances returned for every 100th vector, and return the mean recall@10."""
    hits_by_query, recalls = defaultdict(list), []
    for query_id, *hit in sorted(result_df.collect()):
        hits_by_query[query_id].append(hit)
    assert list(hits_by_query) == list(range(0, len(vectors), 100))
    for query_id, hits in hits_by_query.items():
        ranks, ids, distances = map(list, zip(*hits))
        exact_distances = np.linalg.norm(
            vectors.astype(float) - vectors[query_id], axis=1
        )
        exact_distances[query_id] = np.inf
        assert ranks == list(range(1, 11)) and sorted(zip(distances, ids)) == list(
            zip(distances, ids)
        )
        assert distances == pytest.approx(exact_distances[ids], rel=1e-12)
        recalls.append(
            len(set(ids) & set(np.argsort(exact_distances, kind="stable")[:10])) / 10
        )
    return np.mean(recalls)


def clustered(rng, count):
    return (
        rng.normal(size=(40, 16))[rng.integers(0, 40, count)]
        + 0.2 * rng.normal(size=(count, 16))
    ).astype("f4")


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    points = clustered(np.random.default_rng(1), 6000).astype(float)
    centroids = fit_balanced_centroids(points, 200)
    nearest = squared_distances(points, centroids).argmin(axis=1)
    assert np.bincount(nearest).max() < 3 * 30
    assert (
        np.mean(CentroidGraph.connect(centroids).search(points, 8)[0][:, 0] == nearest)
        > 0.98
    )


@pytest.mark.parametrize("shape", ["clustered", "uniform", "a third equal"])
def test_recall(spark, shape):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(6000, 32)).astype("f4")
        if shape == "uniform"
        else clustered(rng, 6000)
    )
    if shape == "a third equal":
        vectors[::3] = vectors[0]
    vectors_df = create_df(spark, list(enumerate(vectors)), VECTOR_SCHEMA)
    index = build_index(vectors_df, list_size=40)
    assert (
        measure_recall(search(index, vectors_df.filter("vec_id % 100 = 0")), vectors)
        >= 0.93
    )

    blocks = [row.ids for row in index.postings.select("ids").collect()]
    replica_counts = Counter(vec_id for block in blocks for vec_id in block)
    assert (
        len(replica_counts) == len(vectors)
        and max(replica_counts.values()) == REPLICAS
        and max(map(len, blocks)) <= BLOCK_ROWS
    )
    assert shape == "uniform" or index.beam < len(index.graph.value.centroids) / 3


def test_duplicate_vectors_are_all_indexed_without_pairwise_comparison(spark):
    vectors = clustered(np.random.default_rng(3), 6000)
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, list(enumerate(vectors)), VECTOR_SCHEMA)
    index = build_index(vectors_df, list_size=40)
    blocks = index.postings.select("spare", "ids").collect()
    assert {vec_id for block in blocks for vec_id in block.ids} == set(range(6000))
    assert (
        sum(
            vec_id % 3 == 0
            for block in blocks
            if not block.spare
            for vec_id in block.ids
        )
        <= 50
    )

    expected = [
        (query_id, rank, vec_id, 0)
        for query_id in (0, 30, 5997)
        for rank, vec_id in enumerate(
            [other_id for other_id in range(0, 33, 3) if other_id != query_id][:10], 1
        )
    ]
    result_df = search(index, vectors_df.filter("vec_id IN (0, 30, 5997)"))
    assert sorted(result_df.collect()) == expected
    assert "BroadcastExchange" not in get_executed_plan(result_df)


def test_index_save_load_round_trip(spark, tmp_path):
    vectors_df = create_df(
        spark, list(enumerate(clustered(np.random.default_rng(4), 1500))), VECTOR_SCHEMA
    )
    index = build_index(vectors_df, k=3, list_size=40)
    path = str(tmp_path / "index")
    save_index(index, path)
    loaded_index = load_index(spark, path)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert (loaded_index.k, loaded_index.beam, loaded_index.ratio) == (
        3,
        index.beam,
        index.ratio,
    )
    results = sorted(search(loaded_index, queries_df).collect())
    assert len(results) == 15 * 3 and results == sorted(
        search(index, queries_df).collect()
    )
    with pytest.raises(FileExistsError):
        save_index(index, path)


def test_handles_invalid_tied_duplicate_and_short_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [1, 1]),
        (5, [1, 1]),
        (3, [1, -1]),
        (4, [1]),
        (9, [3e38, 0]),
    ]
    invalid_rows = [
        (1, None),
        (2, [0, 0]),
        (6, [1, None]),
        (7, [math.nan, 1]),
        (8, [-math.inf, 1]),
    ]
    invalid_rows += [(100, []), (None, [1, 0])]
    vectors_df = with_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA),
        "list",
        "rank",
        "distance",
    )
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0"))
    assert sorted(result_df.collect()) == [
        (0, 1, 4, 0),
        (0, 2, 3, 1),
        (0, 3, 5, 1),
        (0, 4, 9, float(np.float32(3e38))),
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1, 2])]])
def test_no_candidates(spark, vectors):
    vectors_df = create_df(spark, vectors, VECTOR_SCHEMA)
    assert search(build_index(vectors_df), vectors_df).collect() == []


def test_query_recall_on_sample_data(spark, sample_data):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                stored(sample_data, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        measure_recall(queries.nearest_neighbours(spark, sample_data), vectors) >= 0.93
    )
