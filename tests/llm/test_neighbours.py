"""Tests for nearest neighbour search over learned partitions, compared with brute force."""

import math

import numpy as np
import pytest

from roomtally.llm import queries
from roomtally.llm.neighbours import VectorIndex, find_nearest_neighbours
from roomtally.llm.partition_router import (
    PartitionRouter,
    partition_graph,
    l2_normalize,
    build_knn_graph,
)
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import read_table, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    return rng.normal(rng.normal(size=(40, 16))[rng.integers(40, size=count)], 0.4)


def brute_force_knn(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    neighbours = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        products = np.array(list(vectors.values())) * vectors[query_id]
        scored = sorted(
            (-s, vec_id)
            for vec_id, s in zip(vectors, sum(products.T))
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbours)


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    retrieved, relevant = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score in result}
        for result in (actual, expected)
    )
    return len(retrieved & relevant) / len(relevant)


def test_partitioning_is_balanced_preserves_locality_and_is_learned_by_router():
    points = l2_normalize(generate_clustered_vectors(2000))
    graph = build_knn_graph(points)
    labels = partition_graph(points, graph, 10)
    assert np.bincount(labels).max() <= 210
    assert (labels[graph] == labels[:, None]).mean() > 0.85
    assert (
        PartitionRouter.fit(points, 10).rank(points, 1)[:, 0] == labels
    ).mean() > 0.85


def test_recall_on_sample_data(spark, sample_tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table(sample_tables, "embeddings")
    }
    actual = rows(queries.embedding_neighbours(spark, sample_tables))
    assert recall(actual, brute_force_knn(vectors, 20)) >= 0.9


def test_few_probes_give_high_recall_on_clustered_vectors_and_full_probe_is_exact(
    spark,
):
    vectors = dict(enumerate(generate_clustered_vectors(4000).tolist()))
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    query_df = vectors_df.filter("vec_id % 20 = 0")
    expected = brute_force_knn(vectors, 10)
    index = VectorIndex.build(vectors_df, sample_rows=1000)
    assert index.rows.count() == 4000 and index.router.parts == 16
    actual_recall = recall(rows(index.search(query_df, 10, visits=2)), expected)
    assert (
        actual_recall == pytest.approx(index.recall_by_visits(query_df, 10)[1])
        and actual_recall > 0.9
    )
    assert sorted(rows(index.search(query_df, 10, visits=16, tile_rows=50))) == expected


def test_oversized_partitions_are_split_again(spark):
    points = generate_clustered_vectors(6000)
    points[1::3] = points[1]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    query_df = vectors_df.filter("vec_id % 20 = 0")
    expected = brute_force_knn(vectors, 10)
    index = VectorIndex.build(vectors_df, sample_rows=400, part_rows=60)
    num_partitions = index.router.parts
    assert index.rows.count() == 6000 and num_partitions > 4 * (400 // 32)

    ranking = index.router.rank(points, num_partitions)
    assert (np.sort(ranking) == np.arange(num_partitions)).all()
    assert (index.router.rank(points, 3) == ranking[:, :3]).all()

    num_probes = num_partitions // 4
    actual_recall = recall(rows(index.search(query_df, 10, num_probes)), expected)
    assert actual_recall == pytest.approx(
        index.recall_by_visits(query_df, 10, trials=300)[num_probes - 1]
    )
    assert actual_recall > 0.9
    assert (
        sorted(rows(index.search(query_df, 10, num_partitions, tile_rows=200)))
        == expected
    )


def test_ties_are_broken_by_smallest_id(spark):
    vectors = dict(enumerate(generate_clustered_vectors(900).tolist()))
    vectors |= dict.fromkeys(range(0, 900, 3), [9.1] * 16)
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    actual = rows(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 60 = 0"), k=5)
    )
    assert sorted(actual) == [
        row for row in brute_force_knn(vectors, 5) if row[0] % 60 == 0
    ]


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_vectors = {
        -20: [1.0, 0.0],
        0: [-1.0, -1.0],
        1: [1e150, 2.0],
        2: [1e-300, 0.0],
        3: [1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    invalid_rows = [
        (20 * n + 20, vector) for n, vector in enumerate(invalid_vectors)
    ] + [(None, [5.0, 5.0])]
    duplicate_rows = [(0, valid_vectors[0]), (3, [0.5, 9.0])]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            VECTOR_SCHEMA,
            [*valid_vectors.items(), *invalid_rows, *duplicate_rows],
        )
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0")
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert sorted(rows(result_df)) == brute_force_knn(valid_vectors, 20)


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, vectors):
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors)
    assert (
        rows(find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0")))
        == []
    )
