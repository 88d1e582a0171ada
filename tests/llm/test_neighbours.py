import numpy as np
import pytest
from pyspark.sql.functions import lit

from castline.llm.kd_tree import build_tree
from castline.llm.neighbours import (
    SearchSettings,
    _Index,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.support import (
    LARGE_INPUT_CONF,
    collect_rows,
    settings,
    collect_sorted_tuples,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"
MULTI_SHARD_SETTINGS = SearchSettings(
    sample_rows=300, rows_per_shard=200, queries_per_block=40
)


def create_vectors_df(spark, matrix):
    return spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def compute_recall(rows, matrix, query_ids, k):
    """Return recall@k of ``rows`` against brute-force search, also asserting that scores and ranks are correct."""
    hits = 0
    for query_id in query_ids:
        scores = np.cumsum(matrix.astype(float) * matrix[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.lexsort((np.arange(len(matrix)), -scores))
            if vec_id != query_id
        ]
        neighbours = sorted(
            (row["rank"], row["vec_id"], row["score"])
            for row in rows
            if row["query_id"] == query_id
        )
        neighbour_ids = {vec_id for _, vec_id, _ in neighbours}
        assert neighbours == [
            (rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(
                filter(neighbour_ids.__contains__, exact_ranking), 1
            )
        ]
        assert len(neighbours) == k
        hits += len(neighbour_ids.intersection(exact_ranking[:k]))
    return hits / (k * len(query_ids))


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case)
        for case in ((0.95, 1), (0.5, 2), (0.99, 10), (0.05, 30))
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 23.209, 18.493], abs=1e-3)


def test_kd_tree_finds_all_points_within_radius_and_prunes_most_leaves():
    points = np.random.default_rng(1).normal(size=(4000, 3)).round(1)
    visited = np.zeros((50, 4000), bool)
    for leaf, query_indices in build_tree(points, 16).leaves_within(
        points[:50], np.full(50, 0.095)
    ):
        visited[np.ix_(query_indices, leaf.members)] = True
    assert (
        visited[((points[:50, None] - points) ** 2).sum(axis=2) <= 0.095].all()
        and visited.mean() < 0.05
    )


@pytest.mark.parametrize("shape", ["isotropic", "uneven lengths", "a third copies"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(1500, 32))
    if shape == "uneven lengths":
        matrix *= rng.lognormal(size=(1500, 1))
    if shape == "a third copies":
        matrix[::3] = matrix[0]
    matrix = matrix.astype(np.float32)
    vectors_df = create_vectors_df(spark, matrix)
    with settings(spark, LARGE_INPUT_CONF if shape == "a third copies" else {}):
        rows = collect_rows(
            nearest_neighbours(
                vectors_df,
                vectors_df.filter("vec_id % 20 = 0"),
                10,
                MULTI_SHARD_SETTINGS,
            )
        )
    assert compute_recall(rows, matrix, range(0, 1500, 20), 10) >= 0.9


def test_early_stopping_skips_most_shards_for_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(60, 32)).repeat(50, axis=0) + rng.normal(
        scale=0.02, size=(3000, 32)
    )
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    original_search, probe_counts = _Index.search, []
    monkeypatch.setattr(
        _Index,
        "search",
        lambda index, probes_df, k: probe_counts.append(probes_df.count())
        or original_search(index, probes_df, k),
    )
    vectors_df = create_vectors_df(spark, matrix)
    rows = collect_rows(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 30 = 0"), 10, MULTI_SHARD_SETTINGS
        )
    )
    assert compute_recall(rows, matrix, range(0, 3000, 30), 10) >= 0.9
    assert sum(probe_counts) < 100 * 4


def test_handles_invalid_vectors_ties_few_candidates_and_empty_input(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0, 1.0]),
        (4, [2.0, 5.0]),
        (3, [2.0, -1.0]),
        (3, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["id", "vector", "rank", "score"], lit("x"))
    )
    queries_df = vectors_df.filter("vec_id NOT BETWEEN 2 AND 4")
    assert collect_sorted_tuples(nearest_neighbours(vectors_df, queries_df, 20)) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -3.0),
    ]
    empty_df = vectors_df.limit(0)
    self_match_df = vectors_df.filter("vec_id = 1")
    for case_vectors_df, case_queries_df in (
        (empty_df, queries_df),
        (vectors_df, empty_df),
        (self_match_df, queries_df),
    ):
        assert (
            collect_rows(nearest_neighbours(case_vectors_df, case_queries_df, 20)) == []
        )
