import math
from collections import defaultdict

import numpy as np
import pytest

from plantflow.llm.neighbours import (
    CollisionIndex,
    CollisionSearchConfig,
    SortedProjections,
    QueryWindows,
    nearest_neighbours,
)
from plantflow.llm.queries import nearest_embeddings
from tests.llm.corpus import stored_rows, with_clashing_columns
from tests.support import assert_same_rows, create_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(
    result_rows: list,
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    k: int,
) -> float:
    """Compute recall@k against a brute-force search, asserting that scores and ranks are exact."""
    rows_by_query = defaultdict(list)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    for row in sorted(result_rows):
        assert row.score == pytest.approx(
            vectors[index_by_id[row.query_id]] @ vectors[index_by_id[row.vec_id]],
            rel=1e-12,
        )
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == sorted(query_ids)
    hits = 0
    for query_id, rows in rows_by_query.items():
        assert [
            row.rank for row in sorted(rows, key=lambda row: (-row.score, row.vec_id))
        ] == list(range(1, k + 1))
        ranked_ids = ids[np.lexsort((ids, -(vectors @ vectors[index_by_id[query_id]])))]
        hits += len(
            {row.vec_id for row in rows} & set(ranked_ids[ranked_ids != query_id][:k])
        )
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(
    ("dimensions", "norm_spread"), [(64, 0), (2, 0.5), (24, 1), (200, 0.3)]
)
def test_recall_is_at_least_90_percent_across_blocks(spark, dimensions, norm_spread):
    rng = np.random.default_rng(dimensions)
    ids = np.arange(3000)
    vectors = rng.normal(size=(len(ids), dimensions)) * rng.lognormal(
        0, norm_spread, (len(ids), 1)
    )
    vectors_df = create_dataframe(
        spark, VECTORS_SCHEMA, zip(ids.tolist(), vectors.tolist())
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 30 = 0"),
        10,
        CollisionSearchConfig(block_rows=1500),
    )
    assert recall(neighbours_df.collect(), ids, vectors, ids[::30], 10) >= 0.9


def test_candidate_count_stays_small_for_clustered_data():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(100, 64)), 40, axis=0) + 0.2 * rng.normal(
        size=(4000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates, _ = CollisionIndex(
        np.arange(4000), vectors, CollisionSearchConfig()
    ).candidates(0, vectors[0], 10)
    assert 10 <= len(candidates) < 60


def test_collision_counts_match_brute_force_as_windows_widen():
    rng = np.random.default_rng(2)
    projections = rng.normal(size=(16, 300)).round(1)
    centres = 3 * rng.normal(size=16)
    windows = QueryWindows(SortedProjections(projections), centres)
    for half_width in (0.01, 0.3, 0.3, 1, 6, 6.5, 100):
        windows.widen(half_width)
        assert (
            windows.collisions
            == (np.abs(projections - centres[:, None]) < half_width).sum(axis=0)
        ).all()


def test_score_floor_prunes_block_without_close_vectors():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(4000), vectors, CollisionSearchConfig())
    assert len(index.candidates(0, vectors[0], 10)[0]) > 200
    assert len(index.candidates(0, vectors[0], 10, floor=0.8)[0]) == 0


def test_recall_holds_across_multiple_rounds_of_blocks_smaller_than_k(spark):
    ids = np.arange(600)
    vectors = np.random.default_rng(4).normal(size=(600, 16))
    vectors_df = create_dataframe(
        spark, VECTORS_SCHEMA, zip(ids.tolist(), vectors.tolist())
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 30 = 0"),
        10,
        CollisionSearchConfig(block_rows=8),
    )
    assert recall(neighbours_df.collect(), ids, vectors, ids[::30], 10) >= 0.9


def test_distinct_vectors_with_same_id_are_separate_candidates_and_share_a_ranking(
    spark,
):
    vectors_df = create_dataframe(
        spark, VECTORS_SCHEMA, [(1, [1.0]), (1, [2.0]), (2, [3.0]), (3, [5.0])]
    )
    assert_same_rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id < 3"), 3),
        [
            (1, 1, 3, 10.0),
            (1, 2, 2, 6.0),
            (1, 3, 3, 5.0),
            (2, 1, 3, 15.0),
            (2, 2, 1, 6.0),
            (2, 3, 1, 3.0),
        ],
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors_df = create_dataframe(
        spark,
        VECTORS_SCHEMA,
        [
            (vec_id, [1.0, 2.0] if vec_id % 2 else [0.5, -vec_id])
            for vec_id in range(200)
        ],
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 2 = 1"),
        2,
        CollisionSearchConfig(block_rows=60),
    )
    expected_ids = {
        query_id: [vec_id for vec_id in (1, 3, 5) if vec_id != query_id]
        for query_id in range(1, 200, 2)
    }
    assert_same_rows(
        neighbours_df,
        [
            (query_id, rank, ids[rank - 1], 5.0)
            for query_id, ids in expected_ids.items()
            for rank in (1, 2)
        ],
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e150, 0.0]),
        (3, [1e-150]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_clashing_columns(
        create_dataframe(
            spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)]
        ),
        "vector",
        "score",
    )
    assert_same_rows(
        nearest_neighbours(vectors_df, vectors_df, 20),
        [
            (1, 1, 3, 1e-150),
            (1, 2, 2, -1e150),
            (2, 1, 3, -1.0),
            (2, 2, 1, -1e150),
            (3, 1, 1, 1e-150),
            (3, 2, 2, -1.0),
        ],
    )


def test_returns_no_rows_for_empty_inputs_or_only_self_matches(spark):
    single_row_df = create_dataframe(spark, VECTORS_SCHEMA, [(1, [1.0])])
    for vectors_df, queries_df in (
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df, 3).collect() == []


def test_sample_embeddings_meet_recall_target(spark, medium_folder):
    rows = stored_rows(medium_folder, "embeddings")
    ids, vectors = (
        np.array([row[column] for row in rows]) for column in ("vec_id", "embedding")
    )
    assert (
        recall(
            nearest_embeddings(spark, medium_folder).collect(),
            ids,
            vectors,
            ids[ids % 20 == 0],
            20,
        )
        >= 0.9
    )
