import math

import numpy as np
import pytest

from clickloom.llm import jobs, neighbours
from clickloom.llm.kmeans_tree import fit_tree
from tests.support import assert_same_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    result = []
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        ]
    return result


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def clustered(table):
    """Generate and index 20 clusters far from the origin, with a third of the rows sharing the same vector."""
    rng = np.random.default_rng(0)
    points = (
        1e6
        + rng.normal(size=(20, 8))[rng.integers(20, size=1_500)] * 6
        + rng.normal(size=(1_500, 8))
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = neighbours.get_valid_vectors(table(vectors.items(), VECTORS_SCHEMA))
    return (
        vectors,
        vectors_df,
        neighbours.build_index(
            vectors_df, 8, sample_values=8 * 800, branching=4, leaf_size=16
        ),
    )


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(1).normal(size=(600, 5))
    tree = fit_tree(points, branching=3, leaf_size=10)
    assert np.bincount(tree.assign(points)).max() < 30 and tree.child_count.max() == 3
    for point, leaf in zip(points[:20], tree.assign(points[:20])):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.leaf_count)
        )


def test_exhaustive_search_is_exact_with_small_cells_and_blocks(clustered):
    vectors, vectors_df, index = clustered
    assert index.leaf_sizes.sum() == len(vectors)
    result_df = neighbours.search(
        index,
        vectors_df.filter("vec_id % 50 = 0"),
        5,
        len(index.leaf_sizes),
        100,
        block_queries=8,
    )
    assert_same_rows(
        map(tuple, result_df.collect()),
        brute_force_knn(vectors, range(0, 1_500, 50), 5),
    )


def test_calibration_generalizes_to_held_out_queries_and_prunes_most_leaves(clustered):
    vectors, vectors_df, index = clustered
    calibration = neighbours.calibrate(
        index, vectors_df.filter("vec_id % 2 = 0"), 10, recall=0.97
    )
    assert calibration.recall >= 0.97 and calibration.visits < len(index.leaf_sizes) / 4
    actual = neighbours.search(
        index, vectors_df.filter("vec_id % 10 = 1"), 10, calibration.visits
    ).collect()
    assert (
        compute_recall(actual, brute_force_knn(vectors, range(1, 1_500, 10), 10)) > 0.93
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(table):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [1.0, 1.0]),
        (9, [1.0, 1.0]),
        (9, [7.0, 7.0]),
        (4, [1.0, -1.0]),
        (5, [1.0, 0.0]),
    ]
    invalid_rows = enumerate(
        [
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [math.nan, 1.0],
            [-math.inf, 1.0],
            [1.0, 0.0, 0.0],
        ],
        10,
    )
    vectors_df = table(
        [*valid_rows, *invalid_rows, (None, [1.0, 0.0])], VECTORS_SCHEMA
    ).selectExpr("*", "'mine' AS vector", "1 AS leaf")
    result_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 5, 0.0),
        (0, 2, 4, 1.0),
        (0, 3, 9, 1.0),
    ]


def test_queries_only_match_vectors_of_same_dimension(table):
    vectors_df = table(
        enumerate(
            [[1.0, 0.0], [1.0, 1.0], [1.0, 0.0, 0.0], [1.0, 0.0, 2.0], [1.0, 3.0, 0.0]]
        ),
        VECTORS_SCHEMA,
    )
    queries_df = vectors_df.filter("vec_id IN (0, 2)").union(
        table([(9, [1.0])], VECTORS_SCHEMA)
    )
    assert collect_sorted_rows(
        neighbours.find_nearest_neighbours(vectors_df, queries_df)
    ) == [(0, 1, 1, 1.0), (2, 1, 3, 2.0), (2, 2, 4, 3.0)]


@pytest.mark.parametrize(
    "rows, queries",
    [([], "true"), ([(0, [1.0])], "true"), ([(1, [1.0]), (2, [2.0])], "false")],
)
def test_returns_no_rows_without_queries_or_candidates(table, rows, queries):
    vectors_df = table(rows, VECTORS_SCHEMA)
    assert (
        collect_sorted_rows(
            neighbours.find_nearest_neighbours(vectors_df, vectors_df.filter(queries))
        )
        == []
    )


def test_job_meets_recall_target_with_exact_scores(spark, sample):
    vectors = dict(
        spark.read.parquet(f"{sample}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    result_df = jobs.search_embeddings(spark, sample)
    actual = collect_sorted_rows(result_df)
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in sorted(vectors) if vec_id % 100 == 0], 10
    )
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert [row[:2] for row in actual] == [
        row[:2] for row in expected
    ] and compute_recall(actual, expected) >= 0.95
    assert all(
        math.isclose(score, math.dist(vectors[a], vectors[b]), rel_tol=1e-14)
        for a, _, b, score in actual
    )
