"""Tests for spot signatures against a pure-Python reference. All texts are synthetic."""

import random
import re

import pytest

from folioguard.llm.spot_signatures import (
    ANCHOR_WORDS,
    SKIP_WORDS,
    SpotSignatureConfig,
    compare_texts,
    match_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    edited,
    generate_text,
    cluster_by_jaccard,
    with_colliding_columns,
)
from tests.support import (
    evaluate_column_function,
    make_dataframe,
    get_physical_plan,
    rows,
)


def generate_text_with_stopwords(seed: int, num_words: int = 150) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice([word, word, word, "The", "of", "with"])
        for word in generate_text(seed, num_words).split()
    )


def chains(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    filtered_words = [
        word for word in words if word in ANCHOR_WORDS or word not in SKIP_WORDS
    ]
    signatures = set()
    next_words = []
    for word in reversed(filtered_words):
        if word not in ANCHOR_WORDS:
            next_words = [word, *next_words[:2]]
        elif next_words:
            signatures.add((word, *next_words))
    return (
        signatures
        or {(None, *words[n : n + 3]) for n in range(len(words))}
        or ({text} if text else set())
    )


def test_signature_consists_of_anchor_and_following_content_words(spark):
    texts = [
        "the red fox runs",
        "Menu | THE red, with fox on runs fast",
        "the red fox sleeps",
        "a red fox runs",
    ]
    baseline, noisy, *others = evaluate_column_function(
        spark, SpotSignatureConfig().signatures, texts
    )
    assert len(baseline) == 1 and baseline == noisy and baseline not in others
    strided = evaluate_column_function(
        spark,
        SpotSignatureConfig(chain=2, distance=2).signatures,
        ["the red fox runs", "the red hen runs"],
    )
    assert strided[0] == strided[1]


def test_compare_texts_returns_jaccard_similarity_of_signatures(spark):
    pairs = [
        (
            generate_text_with_stopwords(seed),
            edited(generate_text_with_stopwords(seed), seed, seed),
        )
        for seed in range(25)
    ]
    pairs += [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    pairs += [
        (
            generate_text_with_stopwords(99, 100_000),
            generate_text_with_stopwords(99, 60_000),
        )
    ]
    pairs_df = make_dataframe(
        spark,
        "n int, text string, before string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    compared_df = compare_texts(with_colliding_columns(pairs_df), ["before"])
    actual = rows(compared_df, "n", "before_likeness", "before_matches")
    for (_, similarity, is_match), pair in zip(actual, pairs, strict=True):
        left, right = map(chains, pair)
        assert similarity == (
            len(left & right) / len(left | right) if left | right else 1
        )
        assert is_match == (similarity >= 0.8)
    assert "Python" not in get_physical_plan(compared_df)


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_finds_all_matches_across_length_partitions(spark, threshold):
    varied_length_texts = [
        generate_text_with_stopwords(1, num_words)
        for num_words in (40, 46, 70, 80, 90, 200, 230, 600)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *varied_length_texts,
        *(edited(generate_text_with_stopwords(2), seed, seed) for seed in range(40)),
    ]
    signature_sets = {doc_id: chains(text) for doc_id, text in enumerate(texts)}
    expected = [
        (n, len(signature_sets[n]), root, n == root)
        for n, root in cluster_by_jaccard(signature_sets, threshold).items()
    ]
    assert rows(match_documents(corpus(spark, texts), float(threshold))) == expected


def test_duplicate_rows_null_ids_and_empty_table(spark):
    matched_df = match_documents(
        corpus(
            spark, [(2, "the fox"), (2, "the fox"), (3, "The fox!"), (None, "the fox")]
        )
    )
    assert rows(matched_df, "doc_id", "kept") == [
        (None, True),
        (2, True),
        (2, True),
        (3, False),
    ]
    assert match_documents(corpus(spark, [])).count() == 0
