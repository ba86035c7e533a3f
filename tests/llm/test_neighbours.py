"""Tests for learned partitioning and approximate nearest-neighbour search against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from starwright.llm import queries, routing
from starwright.llm.neighbours import build_index, nearest_neighbours, recall_by_probes
from tests.compare import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, 16))[rng.integers(40, size=count)] + rng.normal(
        0, 0.3, (count, 16)
    )


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate ranks and scores, and return recall@k."""
    hits = 0
    results = results.toPandas().sort_values("rank")
    for query_id in query_ids:
        rows = results[results.query_id == query_id]
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows.score.to_numpy() == pytest.approx(scores[rows.vec_id], rel=1e-12)
        assert rows.equals(
            rows.sort_values(["score", "vec_id"], ascending=[False, True])
        )
        scores[query_id] = -np.inf
        hits += np.isin(np.argsort(-scores, kind="stable")[:k], rows.vec_id).sum()
    return hits / len(results)


def test_partitions_are_balanced_and_colocate_neighbours():
    points = routing.directions(make_clustered_vectors(2000))
    graph = routing.build_knn_graph(points)
    partition_ids = routing.partition_graph(points, graph, 10, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 210
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_few_probes_give_high_recall_on_clustered_vectors(table):
    index = build_index(
        table(SCHEMA, *enumerate(make_clustered_vectors(4000).tolist())),
        sample_size=1500,
        partitions=20,
    )
    assert index.sizes.sum() == 4000
    assert (
        recall_by_probes(index, index.rows.where("vec_id % 50 = 0").toArrow(), k=10)[2]
        > 0.9
    )


def test_recall_with_skewed_data_varying_norms_and_small_tiles(table):
    vectors = make_clustered_vectors(1500) * np.random.default_rng(1).lognormal(
        0, 0.5, (1500, 1)
    )
    vectors[::3] = 3 * vectors[0]
    df = table(SCHEMA, *enumerate(vectors.tolist()))
    actual = nearest_neighbours(
        build_index(df), df.where("vec_id % 10 = 0"), k=10, tile_rows=60
    )
    assert validate_and_compute_recall(actual, vectors, range(0, 1500, 10), k=10) >= 0.9


def test_handles_edge_case_rows_and_fewer_than_k_candidates(table):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0, 7.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    df = table(SCHEMA, *valid_rows, *enumerate(invalid_vectors, 20), (None, [9.0, 9.0]))
    df = df.selectExpr("*", "'mine' AS partition", "'mine' AS score", "'mine' AS _rank")
    actual = nearest_neighbours(build_index(df), df.where("vec_id % 20 = 0"))
    assert_rows(actual, [(0, 1, 3, 2.0), (0, 2, 9, 2.0), (0, 3, 4, -1.0)])


@pytest.mark.parametrize(("indexed", "asked"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_without_queries_or_candidates(table, indexed, asked):
    df = table(SCHEMA, (0, [1.0, 2.0]))
    assert (
        nearest_neighbours(build_index(df.limit(indexed)), df.limit(asked)).collect()
        == []
    )


def test_recall_on_sample(spark, large_sample_folder):
    embeddings = pq.read_table(f"{large_sample_folder}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    actual = queries.embedding_neighbours(spark, large_sample_folder)
    assert (
        validate_and_compute_recall(actual, vectors, range(0, len(vectors), 20), k=20)
        >= 0.9
    )
