"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.support import get_executed_plan
from tests.support import values
from upkeep.functions.frames import create_literal_df
from upkeep.llm.neighbours import (
    CollisionIndex,
    SearchSettings,
    measure_recall,
    nearest_neighbours,
)

COLUMNS = ("query_id", "rank", "vec_id", "distance")


def table(spark, rows):
    return create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_neighbours(points: np.ndarray, query_id: int, k: int = 10) -> list[int]:
    sorted_ids = np.argsort(
        np.linalg.norm(points - points[query_id], axis=1), kind="stable"
    )
    return sorted_ids[sorted_ids != query_id][:k].tolist()


def generate_points(kind: str, size: int = 3_000) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.standard_normal((size, 32))
    if kind == "clustered":
        cluster_ids = rng.integers(0, 20, size)
        return (
            points * np.logspace(-4, 1, 20)[cluster_ids, None]
            + 50 * points[cluster_ids]
        )
    return points


@pytest.mark.parametrize("kind", ["uniform", "clustered"])
def test_recall_is_high_across_shards_and_blocks(spark, kind):
    points = generate_points(kind)
    vectors = table(spark, list(enumerate(points.tolist())))
    settings = SearchSettings(shard_rows=1_000, block_rows=25)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), settings=settings
    )
    rows = values(result, *COLUMNS)

    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 3_000, 50)
        for vec_id in brute_force_neighbours(points, query_id)
    }
    assert len(rows) == len(expected_pairs)
    assert len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
    ) >= 0.95 * len(expected_pairs)
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for query_id, _, vec_id, distance in rows:
        assert distance == pytest.approx(
            math.dist(points[query_id], points[vec_id]), rel=1e-12
        )
    assert "Broadcast" not in get_executed_plan(
        result
    ) and "Cartesian" not in get_executed_plan(result)


@pytest.mark.parametrize("kind", ["uniform", "clustered"])
def test_collision_index_prunes_most_candidates(kind):
    points = generate_points(kind, 10_000)
    ids = np.arange(10_000)
    index = CollisionIndex(ids, points, SearchSettings())
    results = index.search(ids[:20], points[:20], 10)
    assert (
        sum(
            len({*neighbour_ids} & {*brute_force_neighbours(points, n)})
            for n, (neighbour_ids, _) in enumerate(results)
        )
        >= 190
    )
    assert index.verified < 0.2 * 20 * len(points)


def test_full_recall_matches_brute_force_and_approximate_recall_is_lower(spark):
    points = generate_points("uniform", 1_000)
    vectors = table(spark, list(enumerate(points.tolist())))
    queries = vectors.filter("vec_id < 30")
    exact_neighbours = nearest_neighbours(
        vectors, queries, settings=SearchSettings(recall=1)
    )
    expected = [
        vec_id
        for query_id in range(30)
        for vec_id in brute_force_neighbours(points, query_id)
    ]
    assert [
        vec_id for _, _, vec_id, _ in values(exact_neighbours, *COLUMNS)
    ] == expected
    assert (
        0.5 <= measure_recall(vectors, queries, settings=SearchSettings(recall=0.5)) < 1
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = table(
        spark, [(n, [1.0, 2.0] if n % 3 == 0 else [n, 7.0]) for n in range(900)]
    )
    settings = SearchSettings(shard_rows=300)
    result = nearest_neighbours(vectors, vectors.filter("vec_id = 3"), 3, settings)
    assert values(result, *COLUMNS) == [(3, 1, 0, 0), (3, 2, 6, 0), (3, 3, 9, 0)]


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (1, [9.0, 0.0]),
        (2, [1.0] * 5_000),
    ]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_embeddings, 10)]
    vectors = table(spark, rows).selectExpr(
        "*", "'x' AS rank", "'x' AS shard", "'x' AS distance"
    )
    assert values(nearest_neighbours(vectors, vectors), *COLUMNS) == [
        (0, 1, 1, 5),
        (1, 1, 0, 5),
    ]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert nearest_neighbours(vectors, vectors.limit(0)).count() == 0
