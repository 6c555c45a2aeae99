"""Tests comparing top-k inner product search with brute-force scoring."""

import numpy as np
import pytest

from skypass.llm.queries import nearest_embeddings
from skypass.llm.top_k import top_k_with_pruning, promising_blocks, top_k_inner_products
from tests.llm.corpora import assert_matches_sql, with_ignored_rows, write_corpus

MAX_INT64 = 2**63 - 1


def brute_force_top_k(queries, candidates, k):
    results = set()
    for query_id, query in queries:
        scores = (
            (sum(a * b for a, b in zip(query, candidate, strict=False)), vec_id)
            for vec_id, candidate in candidates
        )
        ranked = sorted(
            (-max(min(score, MAX_INT64), -MAX_INT64), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        )
        results |= {
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        }
    return results


@pytest.mark.parametrize(
    ("width", "largest"), [(2, 1000), (3, 2), (48, 100), (3, 2**40)]
)
def test_search_with_small_blocks_matches_brute_force(spark, width, largest):
    vectors = (
        np.random.default_rng(width)
        .integers(-largest, largest + 1, (400, width))
        .tolist()
    )
    rows = list(
        enumerate(
            vectors + [vectors[0]] * 200 + [[], [0] * width, [1], [1] * (width + 2)]
        )
    )
    queries = rows[::17] + rows[-4:]
    queries_df, candidates_df = (
        spark.createDataFrame(data, "vec_id bigint, vector array<bigint>")
        for data in (queries, rows)
    )
    actual = top_k_inner_products(
        with_ignored_rows(queries_df),
        with_ignored_rows(candidates_df),
        7,
        n_pivots=6,
        block_rows=100,
    ).collect()
    assert len(actual) == len(set(actual)) and set(actual) == brute_force_top_k(
        queries, rows, 7
    )


@pytest.mark.parametrize("centre", [1600, 2400, 38_000_000, 56_000_000, 1_200_000_000])
def test_close_scores_are_exact_around_precision_limits(spark, centre):
    rows = list(
        enumerate(
            (centre + np.random.default_rng(centre).integers(-3, 4, (120, 3))).tolist()
        )
    )
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    actual = top_k_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 5, n_pivots=4
    ).collect()
    assert set(actual) == brute_force_top_k(rows[::10], rows, 5)


def test_prunes_most_blocks_for_clustered_vectors(spark, monkeypatch):
    rng, scan_fractions = np.random.default_rng(1), []
    centroids = rng.choice([-100, 100], (16, 24))
    rows = list(
        enumerate(
            (
                centroids[rng.integers(16, size=2000)] + rng.integers(-5, 6, (2000, 24))
            ).tolist()
        )
    )

    def spy_promising_blocks(queries, candidates, n_pivots, n_blocks):
        query_blocks_df = promising_blocks(queries, candidates, n_pivots, n_blocks)
        scan_fractions.append(query_blocks_df.count() / queries.count() / n_blocks)
        return query_blocks_df

    monkeypatch.setattr("skypass.llm.top_k.promising_blocks", spy_promising_blocks)
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    actual = top_k_inner_products(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, 5, block_rows=50
    ).collect()
    assert (
        set(actual) == brute_force_top_k(rows[::50], rows, 5)
        and scan_fractions[0] < 0.1
    )


def test_tight_bounds_stop_search_early_after_scoring_all_ties():
    vectors = np.array([[5]] * 50 + [[1]] * 10_000)
    top_indices, scores, n_scored = top_k_with_pruning(
        np.array([2]), vectors, 2.0 * vectors[:, 0], 3
    )
    assert (top_indices.tolist(), scores.tolist(), n_scored) == (
        [0, 1, 2],
        [10, 10, 10],
        50,
    )


def test_score_floor_is_inclusive_and_prunes_rows_with_lower_bounds():
    vectors = np.array([[1], [4], [3], [5]])
    top_indices, scores, n_scored = top_k_with_pruning(
        np.array([1]), vectors, vectors[:, 0] + 1.0, 3, floor=4
    )
    assert (top_indices.tolist(), scores.tolist(), n_scored) == ([3, 1], [5, 4], 3)


def test_excludes_invalid_vectors_and_handles_fewer_than_k_candidates(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (-50, [1.0, 1.0]), (1, [0.25, 0.25])]
    rows += [(50, None), (100, [None, 1]), (2, [nan, 1]), (3, [inf, 1])]
    data_dir = write_corpus(tmp_path, embeddings=rows)
    assert sorted(nearest_embeddings(spark, data_dir).collect()) == [
        (-50, 1, 1, 32768),
        (-50, 2, 0, 32512),
        (0, 1, -50, 32512),
        (0, 2, 1, 8128),
    ]


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), sample_dir, "nearest_embeddings"
    )


def test_empty_embeddings_return_no_rows(spark, tmp_path):
    assert nearest_embeddings(spark, write_corpus(tmp_path)).isEmpty()
