"""Tests for exact inner-product search against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from folioguard.llm import queries
from folioguard.llm.cover_tree import CoverTree, DualTreeSearch
from folioguard.llm.vector_search import top_inner_products
from tests.llm.support import read_sample_rows, with_colliding_columns
from tests.support import make_dataframe, rows


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            key: sum(a * b for a, b in zip(vectors[query_id], vector, strict=False))
            for key, vector in vectors.items()
        }
        top_k = sorted(scores.keys() - {query_id}, key=lambda key: (-scores[key], key))[
            :k
        ]
        results += [
            (query_id, rank, key, scores[key])
            for rank, key in enumerate(top_k, start=1)
        ]
    return sorted(results)


def table(spark, vectors, element_type="bigint"):
    return with_colliding_columns(
        make_dataframe(
            spark, f"vec_id bigint, embedding array<{element_type}>", vectors
        )
    )


@pytest.mark.parametrize("block_rows", [40, 32_768])
def test_handles_ties_and_duplicate_vectors_across_block_sizes(spark, block_rows):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-2, 3, (1500, 4)).tolist())
    )
    vectors |= dict.fromkeys(range(0, 1500, 3), [1, 1, 0, 2])
    candidates = table(spark, vectors.items())
    result = top_inner_products(
        candidates.where("vec_id % 25 = 0"), candidates, 5, block_rows
    )
    assert rows(result) == brute_force_knn(vectors, range(0, 1500, 25), 5)


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid = {1: [1.0, 2.0], 2: [3.0], 3: [], 4: [-1.0, 0.5, 9.0]}
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    vectors = table(spark, [*valid.items(), *valid.items(), *invalid], "double")
    assert rows(top_inner_products(vectors, vectors, 5)) == brute_force_knn(
        valid, valid, 5
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = {key: [2**30 + 1, key] for key in range(1, 5)}
    candidates = table(spark, vectors.items())
    assert rows(top_inner_products(candidates, candidates, 2)) == brute_force_knn(
        vectors, vectors, 2
    )


def test_no_candidates_and_no_queries(spark):
    single_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert [
        top_inner_products(*inputs, 5).count()
        for inputs in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [0, 0, 0]


def test_dual_tree_search_prunes_most_pairs_of_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(30, 16)) * 100)[rng.integers(0, 30, 9000)] + rng.normal(
        size=(9000, 16)
    )
    ids = np.arange(9000)
    query_tree = CoverTree(ids[:600] - 600, vectors[:600], leaf_rows=32)
    search = DualTreeSearch(query_tree, CoverTree(ids, vectors, leaf_rows=32), k=3)
    assert (search.ids == np.argsort(-query_tree.vectors @ vectors.T)[:, :3]).all()
    assert search.products < 0.15 * 600 * 9000


def test_sample_search_matches_brute_force(spark, sample_folder):
    embeddings = read_sample_rows(sample_folder, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(256 * value) for value in row["embedding"]]
        for row in embeddings
    }
    expected = brute_force_knn(vectors, [key for key in vectors if key % 50 == 0], 5)
    assert rows(queries.nearest_vectors(spark, sample_folder)) == expected
