"""Tests for binary quantisation and approximate nearest-neighbour search against brute force on random vectors."""

import numpy as np
import pytest

from rillgauge.llm.neighbours import (
    compute_num_blocks,
    build_index,
    quantise_to_bits,
    compute_recall,
    search,
    estimate_sign_products,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import INF, NAN, assert_same_rows, create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(18)
    vectors = rng.normal(size=(3000, 128)) * rng.uniform(0.1, 9, (3000, 1))
    queries = rng.normal(size=(20, 128))
    codes, scale, error = quantise_to_bits(vectors)
    products, rounding_error = estimate_sign_products(codes, queries)
    exact_products = queries @ vectors.T
    std_error = np.hypot(
        error * np.linalg.norm(queries, axis=1)[:, None],
        scale * rounding_error[:, None],
    )
    z_scores = (products * scale - exact_products) / std_error
    assert codes.nbytes == 3000 * 16
    assert np.polyfit(exact_products.ravel(), (products * scale).ravel(), 1)[
        0
    ] == pytest.approx(1, abs=0.02)
    assert (
        z_scores.std() == pytest.approx(1, abs=0.05) and np.mean(z_scores < -2.5) < 0.01
    )


@pytest.mark.parametrize("dimensions", [3, 64, 200])
def test_search_has_high_recall_and_exact_scores_across_blocks(spark, dimensions):
    rng = np.random.default_rng(19)
    vectors = (rng.normal(size=(1500, dimensions)) + 0.5) * rng.uniform(
        0.5, 2, (1500, 1)
    )
    index = build_index(create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())))
    queries_df = index.rows.filter("vec_id % 20 = 0")
    neighbours_df = search(index, queries_df, k=10, block_vectors=600, block_queries=40)

    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 1500, 20)
        for vec_id in np.argsort(-products[query_id])[:10]
    }
    rows = sorted(neighbours_df.collect())
    recall = len(expected_pairs & {(row.query_id, row.vec_id) for row in rows}) / len(
        expected_pairs
    )
    assert recall >= 0.98 and compute_recall(index, queries_df, neighbours_df) == recall
    assert [row.rank for row in rows] == list(range(1, 11)) * 75
    assert [row.score for row in rows] == pytest.approx(
        [products[row.query_id, row.vec_id] for row in rows], 1e-12
    )


def test_block_count_increases_with_dimensionality():
    assert [
        compute_num_blocks(1 << 20, dimensions, 16_384)
        for dimensions in (64, 256, 4096)
    ] == [64, 64, 1024]
    assert compute_num_blocks(0, 64, 16_384) == 1


def test_breaks_ties_among_many_duplicates_by_smallest_id(spark):
    rng = np.random.default_rng(20)
    rows = [
        (n, [9.0] * 8 if n % 3 == 0 else rng.normal(size=8).tolist())
        for n in range(600)
    ]
    index = build_index(create_df(spark, VECTORS_SCHEMA, rows))
    neighbours_df = search(
        index, index.rows.filter("vec_id = 3"), k=3, block_vectors=200
    )
    assert_same_rows(
        neighbours_df, [(3, 1, 0, 648.0), (3, 2, 6, 648.0), (3, 3, 9, 648.0)]
    )


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [NAN, 1.0]),
        (15, [1.0, -INF]),
    ]
    valid_rows = [(0, [1.0, 2.0]), (1, [3.0]), (2, [-1.0, -1.0]), (2, [-1.0, -1.0])]
    vectors_df = with_conflicting_columns(
        create_df(
            spark, VECTORS_SCHEMA, [*invalid_rows, *valid_rows, (None, [5.0, 5.0])]
        ),
        "score",
        "code",
    )
    neighbours_df = search(build_index(vectors_df), vectors_df.filter("vec_id != 1"))
    assert_same_rows(
        neighbours_df,
        [(0, 1, 1, 3.0), (0, 2, 2, -3.0), (2, 1, 0, -3.0), (2, 2, 1, -3.0)],
    )
