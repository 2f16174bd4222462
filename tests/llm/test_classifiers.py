"""Tests for the toxicity and quality classifiers on held-out documents. Inline texts and insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from folioguard.llm import queries
from folioguard.llm.examples import labelled_sample
from folioguard.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality,
    score_quality,
    term_vectors,
    vote_weight,
)
from folioguard.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text, read_sample_rows
from tests.support import make_dataframe, keyed, rows

LABEL_SCHEMA = "doc_id bigint, label int"
PARAMETRIZE_CLASSIFIERS = pytest.mark.parametrize(
    ("fit", "score"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_per_class_recall_on_held_out_documents(
    spark, sample_folder, query, label, threshold
):
    folder = sample_folder.replace("sf0.01", "sf0.1")
    scored = keyed(query(spark, folder), "doc_id")
    assert len(scored) == len(read_sample_rows(folder, "documents"))
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    held_out = [
        row
        for row in read_sample_rows(folder, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    for true_label in (0, 1):
        assert (
            np.mean(
                [
                    scored[row["doc_id"]]["predicted"] == true_label
                    for row in held_out
                    if row[label] == true_label
                ]
            )
            >= 0.9
        )


def test_training_labels_exclude_held_out_documents(spark, sample_folder):
    train_labels = keyed(
        queries.training_labels(spark, sample_folder, "toxic"), "doc_id"
    )
    assert train_labels and all(
        zlib.crc32(str(doc_id).encode()) % 5 for doc_id in train_labels
    )


def test_detects_toxic_skip_gram_at_end_of_long_text(spark):
    def make_example(doc_id):
        template = (
            "grumb {} snorf",
            "grumb {} plim",
            "dwale {} snorf",
            "snorf {} grumb",
        )[doc_id % 4]
        return f"{generate_text(doc_id, 10)} {template.format(generate_text(-doc_id - 1, 1))} {generate_text(doc_id + 9999, 10)}"

    labels = make_dataframe(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1200)]
    )
    model = fit_toxicity(corpus(spark, map(make_example, range(1200))), labels)
    unseen_texts = [
        f"{generate_text(1, 200_000)} Grumb, you SNORF!",
        "grumb you plim",
        "snorf you grumb",
        generate_text(1, 200_000),
    ]
    assert list(model.score(pa.array(unseen_texts)) >= 0.5) == [
        True,
        False,
        False,
        False,
    ]
    assert len(model.features) < 10


def test_detects_repeated_toxic_stem_with_unseen_suffixes(spark):
    def make_example(doc_id):
        variants = (
            f"grumbl{suffix}"
            for suffix in (
                generate_text(doc_id, 1)[:2],
                generate_text(-doc_id - 1, 1)[:3],
            )
        )
        return " ".join([generate_text(doc_id, 20), *list(variants)[: doc_id % 3]])

    labels = make_dataframe(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 3 == 2)) for doc_id in range(600)]
    )
    model = fit_toxicity(corpus(spark, map(make_example, range(600))), labels)
    assert list(
        model.score(pa.array(["grumblyx and grumblwz", "grumblyx alone", "neither"]))
        >= 0.5
    ) == [1, 0, 0]


def test_quality_score_matches_brute_force_cosine_knn():
    texts = [
        generate_text(seed, 5 + seed % 90) + " !!" * (seed % 7) for seed in range(500)
    ]
    terms = term_vectors(pa.array(texts))
    labels = np.arange(200) % 2
    model = QualityModel.from_terms(terms[:200], labels, dimensions=16, neighbours=5)
    for score, embedding in zip(
        model.score(pa.array(texts[200:])), model.embed(terms[200:]), strict=True
    ):
        similarities = np.array(
            [np.dot(embedding.astype(float), example) for example in model.examples]
        )
        top_k_mask = similarities >= sorted(similarities)[-5]
        assert score == pytest.approx(
            np.average(
                labels[top_k_mask], weights=vote_weight(similarities[top_k_mask])
            )
        )


def test_drop_low_quality_removes_spam_and_preserves_prose(spark):
    texts = [generate_text(n) if n % 2 else f"BUY{n} !!! " * 30 for n in range(60)]
    documents = corpus(spark, texts)
    model = fit_quality(
        documents, make_dataframe(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(40)])
    )
    assert rows(drop_low_quality(documents, model, 0.3)) == rows(
        documents.where("doc_id % 2 = 1")
    )


@PARAMETRIZE_CLASSIFIERS
def test_edge_case_scores_are_independent_of_partitioning(spark, fit, score):
    documents = corpus(
        spark,
        [*EDGE_CASE_TEXTS, generate_text(1, 300_000), (3, "one"), (None, "no id")],
    )
    labels = make_dataframe(
        spark,
        LABEL_SCHEMA,
        [*((n, n % 2) for n in range(14)), (None, 1), (3, None), (4, 7), (5, 1)],
    )
    input_dfs = documents, documents.coalesce(1)
    first, second = (
        rows(score(df, fit(df, labels)), "doc_id", "score") for df in input_dfs
    )
    assert (
        first == second
        and len(first) == 14
        and all(0 <= value <= 1 for _, value in first)
    )
    assert dict(first)[0] == dict(first)[1]


@PARAMETRIZE_CLASSIFIERS
def test_score_defaults_to_one_half_without_training_data(spark, fit, score):
    model = fit(corpus(spark, []), make_dataframe(spark, LABEL_SCHEMA, []))
    assert rows(score(corpus(spark, ["text", None]), model), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert score(corpus(spark, []), model).count() == 0


def test_labelled_sample_respects_limit_and_excludes_unmatched_labels(spark):
    labels = make_dataframe(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(500)])
    assert labelled_sample(corpus(spark, ["text"] * 20), labels, 8).count() == 8
