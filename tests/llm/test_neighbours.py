"""Test the projection index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from farelake.llm import queries
from farelake.llm.kd_tree import KdTree
from farelake.llm.neighbours import chi_square_quantile, nearest_neighbours
from tests.llm.samples import read_corpus_table, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(
    neighbours: list[tuple], vectors: dict[int, list[float]], query_ids: list[int]
) -> float:
    """Return recall@10, asserting that the neighbours are correctly ranked and their distances are exact."""
    hits = 0
    for query_id in query_ids:
        distances = {
            vec_id: math.dist(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbours if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11))
        assert list(scores) == pytest.approx(
            [distances[vec_id] for vec_id in ids], rel=1e-12
        )
        assert list(ids) == sorted(
            set(ids), key=lambda vec_id: (distances[vec_id], vec_id)
        )
        hits += len(
            set(ids)
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    assert len(neighbours) == 10 * len(query_ids)
    return hits / len(neighbours)


def test_recall_on_corpus_embeddings(spark, exports):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_corpus_table(exports / "sf0.1", "embeddings")
    }
    neighbours = list(
        map(
            tuple, queries.embedding_neighbours(spark, str(exports / "sf0.1")).collect()
        )
    )
    assert (
        compute_recall(
            neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )


def test_recall_across_shards_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(1_500, 24))
        + 3 * rng.normal(size=(5, 24))[rng.integers(5, size=1_500)]
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, vectors.items())
    neighbours = list(
        map(
            tuple,
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 50 = 0"), shard_rows=100
            ).collect(),
        )
    )
    assert compute_recall(neighbours, vectors, list(range(0, 1_500, 50))) >= 0.9
    assert [row[2] for row in sorted(neighbours) if row[0] == 150] == list(
        range(0, 30, 3)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (3, [2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = table(
        spark, VECTORS_SCHEMA, [*valid_vector_rows, *enumerate(invalid_vectors, 4)]
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 3, 1.0),
        (0, 2, 1, 2.0),
        (0, 3, 2, 2.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(
            table(spark, VECTORS_SCHEMA, []), table(spark, VECTORS_SCHEMA, [(1, [1.0])])
        ).collect()
        == []
    )


def test_kd_tree_returns_all_points_sorted_by_distance():
    points = np.random.default_rng(1).integers(5, size=(700, 3)).astype(float)
    indexes, distances = map(
        np.concatenate,
        zip(*KdTree(points, 20).nearest_first(np.full(3, 1.2), 16), strict=True),
    )
    assert sorted(indexes) == list(range(700)) and (np.diff(distances) >= 0).all()
    assert distances == pytest.approx(((points[indexes] - 1.2) ** 2).sum(axis=1))


def test_leaf_bounding_box_contains_assigned_points():
    rng = np.random.default_rng(2)
    tree = KdTree(rng.normal(size=(200, 3)), 10, covers_space=True)
    query_points = 3 * rng.normal(size=(50, 3))
    assert all(
        leaf in tree.leaves_within(point, 0)
        for point, leaf in zip(query_points, tree.leaf_of(query_points), strict=True)
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "tabulated"),
    [(0.95, 1, 3.841), (0.99, 16, 32.0), (0.5, 6, 5.348)],
)
def test_chi_square_quantiles(probability, degrees, tabulated):
    assert chi_square_quantile(probability, degrees) == pytest.approx(
        tabulated, abs=1e-3
    )
