import math

import numpy as np

from tests.llm.support import components, create_test_df
from tests.support import collect_sorted_rows
from wardhouse.llm import tiles
from wardhouse.llm.projection_forest import (
    ProjectionForest,
    ForestParams,
    normalize_rows,
)
from wardhouse.llm.vector_duplicates import find_near_duplicate_vectors


def embeddings(spark, rows):
    return create_test_df(spark, rows, "vec_id long, embedding array<double>")


def rotate_vectors(rng, unit_vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_recall_at_threshold_holds_for_forests_sized_up_to_a_billion_rows():
    rng = np.random.default_rng(0)
    unit_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    for row_count, min_recall in [(10**5, 0.99), (10**9, 0.9)]:
        forest = ProjectionForest.fit(unit_vectors, row_count, 0.95, ForestParams())
        assignments = [
            forest.leaves(vectors)
            for vectors in (unit_vectors, rotate_vectors(rng, unit_vectors, 0.95))
        ]
        left_leaves, right_leaves = (
            np.split(leaves, counts.cumsum()[:-1]) for leaves, counts in assignments
        )
        assert (
            np.mean(
                [
                    bool(set(left) & set(right))
                    for left, right in zip(left_leaves, right_leaves)
                ]
            )
            >= min_recall
        )


def test_matches_brute_force_with_a_third_of_rows_in_one_cluster(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(400, 32)))
    cluster = rotate_vectors(rng, base[[0] * 300], rng.uniform(0.96, 1, (300, 1)))
    above_threshold = rotate_vectors(rng, base[1:80], 0.951)
    below_threshold = rotate_vectors(rng, base[80:160], 0.949)
    vectors = rng.permutation(
        np.vstack(
            [base, cluster, 3 * above_threshold, below_threshold, base[[0, 0, 5, 200]]]
        )
    )
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings_df, shape=ForestParams(leaf_size=32), block_rows=64
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_dense_clusters_missed_by_sampling_are_not_compared_pairwise(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    tile_dfs = []
    original_covering_tiles = tiles.covering_tiles
    centre = normalize_rows(rng.normal(size=(1, 32)))
    vectors = rotate_vectors(
        rng, np.repeat(np.vstack([centre, -centre]), 1000, axis=0), 0.99999
    )
    monkeypatch.setattr(
        tiles,
        "covering_tiles",
        lambda *args: tile_dfs.append(original_covering_tiles(*args)) or tile_dfs[-1],
    )
    embeddings_df = embeddings(spark, enumerate(vectors.tolist(), -1000))
    result_df = find_near_duplicate_vectors(
        embeddings_df, shape=ForestParams(leaf_size=32, sample_size=2), block_rows=64
    )
    assert collect_sorted_rows(result_df) == [
        (n, 999, n // 1000 * 1000, n % 1000 == 0) for n in range(-1000, 1000)
    ]
    assert tile_dfs[0].filter("low != high").isEmpty()


def test_handles_invalid_vectors_and_duplicate_or_null_ids(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    duplicate_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1.0, -0.0]),
        (22, [1e300]),
        (None, [1.0, 0.0]),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(
            embeddings(spark, [*enumerate(invalid_vectors), *duplicate_rows])
        )
    ) == [
        *[(n, 0, n, True) for n in range(len(invalid_vectors))],
        *[(n, 2, 20, n == 20) for n in (20, 21, 22)],
    ]
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()
