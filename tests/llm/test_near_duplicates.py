"""Tests for near-duplicate detection against a brute-force all-pairs reference. Inline texts are synthetic."""

import re

import numpy as np
import pytest

from folioguard.llm import queries
from folioguard.llm.near_duplicates import (
    EMPTY_BIN,
    drop_near_duplicates,
    find_near_duplicates,
    similarity_sketches,
)
from folioguard.llm.words import mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    edited,
    generate_text,
    make_shingles,
    read_sample_rows,
    cluster_by_jaccard,
    split_words,
)
from tests.support import rows


def brute_force_near_duplicates(texts: dict, width: int) -> list[tuple]:
    lowercased = {
        key: re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for key, text in texts.items()
    }
    shingle_sets = {
        key: make_shingles(split_words(text), width) for key, text in lowercased.items()
    }
    return sorted(
        (key, len(shingle_sets[key]), root, key == root)
        for key, root in cluster_by_jaccard(shingle_sets).items()
    )


@pytest.mark.parametrize("width", [2, 5])
def test_duplicates_transitive_chains_and_edge_cases_match_brute_force(spark, width):
    chain = [generate_text(1, 120)]
    long_text = generate_text(3, 60_000)
    for step in range(8):
        chain.append(edited(chain[-1], step, 2))
    borderline_texts = [
        edited(generate_text(2, 100), seed, seed % 9) for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *reversed(chain),
        *borderline_texts,
        long_text,
        edited(long_text, 4, 50),
        long_text[:99_999],
    ]
    assert rows(
        find_near_duplicates(corpus(spark, texts), width)
    ) == brute_force_near_duplicates(dict(enumerate(texts)), width)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    assert rows(find_near_duplicates(corpus(spark, texts), 2), "component_id") == [
        (0,),
        (0,),
        (2,),
        (3,),
    ]


def test_sample_clusters_match_brute_force(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_folder, "documents")
    }
    assert rows(
        queries.near_duplicate_groups(spark, sample_folder)
    ) == brute_force_near_duplicates(texts, 2)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = [
        (5, generate_text(1)),
        (5, generate_text(1)),
        (7, generate_text(1).upper()),
        (None, generate_text(1)),
        (8, None),
        (9, None),
    ]
    documents = corpus(spark, texts)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert rows(deduped_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, 5, 8, 9)
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("size", [1, 10, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hashes = mix64(np.arange(100 * 3 * size, dtype=np.uint64)).reshape(100, -1)
    left, right = (
        similarity_sketches(list(subsets), 240)
        for subsets in (hashes[:, : 2 * size], hashes[:, size:])
    )
    estimates = (left == right).mean(axis=1)
    assert (left != EMPTY_BIN).all()
    assert (
        estimates.mean() == pytest.approx(1 / 3, abs=0.015) and estimates.std() < 0.04
    )
