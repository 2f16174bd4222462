"""Tests for source mixing against an iterative budget allocation reference. Inline texts are synthetic."""

from collections import Counter
from itertools import cycle

import pytest

from folioguard.llm import queries
from folioguard.llm.mixing import mix_sources, apply_mix
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    with_colliding_columns,
    split_words,
)
from tests.support import make_dataframe, keyed, collect_records, rows


def make_source_documents(spark, documents):
    return with_colliding_columns(
        make_dataframe(spark, "doc_id bigint, text string, source string", documents)
    )


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    capped, budget = {}, 1.5 * sizes.total()
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped_weights.values())
        newly_capped = {
            name: 2 * sizes[name]
            for name, weight in uncapped_weights.items()
            if weight * scale > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def assert_mixed_to_target(documents: list[dict], mixed: dict) -> None:
    sizes, sampled_words = Counter(), Counter()
    for document in documents:
        sizes[document["source"]] += len(split_words(document["text"]))
        sampled_words[document["source"]] += mixed[document["doc_id"]]["taken"]
    targets = reference_targets(sizes)
    for document in documents:
        row, source = mixed[document["doc_id"]], document["source"]
        assert (row["size"], row["source_size"]) == (
            len(split_words(document["text"])),
            sizes[source],
        )
        assert (
            row["target"] == pytest.approx(targets[source])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
    assert all(
        abs(sampled_words[source] - target) <= len(sizes)
        for source, target in targets.items()
    )
    assert sampled_words.total() == int(1.5 * sizes.total()) and len(mixed) == len(
        documents
    )


def test_redistributes_capped_budget_across_skewed_empty_and_null_sources(spark):
    counts = {"hot": 120, "B": 20, "a": 1, "": 9, "é": 30, "📎": 14, "￿": 40, None: 25}
    sources = [name for name, count in counts.items() for _ in range(count)]
    documents = [
        {"doc_id": n, "text": generate_text(n, 1 + n % 40), "source": name}
        for n, name in enumerate(sources)
    ]
    documents += [
        {"doc_id": -1, "text": None, "source": "void"},
        {"doc_id": -2, "text": " \n", "source": "a"},
    ]
    documents += [{"doc_id": -3, "text": generate_text(0, 9000), "source": "B"}]
    mixed_df = mix_sources(make_source_documents(spark, documents), (3, 1, 2)).documents
    assert_mixed_to_target(documents, keyed(mixed_df, "doc_id"))
    assert rows(
        mix_sources(
            make_source_documents(spark, documents[::-1]).coalesce(1), (3, 1, 2)
        ).documents
    ) == rows(mixed_df)


def test_sample_mix_matches_reference_targets(spark, sample_folder):
    mixed = keyed(queries.source_mix(spark, sample_folder), "doc_id")
    assert_mixed_to_target(read_sample_rows(sample_folder, "documents"), mixed)


def test_queue_interleaves_sources_by_weight(spark):
    documents = make_source_documents(
        spark, [(n, "one two", "abc"[n % 3]) for n in range(600)]
    )
    queue = rows(
        mix_sources(documents, {"a": 3, "b": 1}, budget_share=0.5).queue,
        "position",
        "doc_id",
    )
    assert [position for position, _ in queue] == list(range(0, 600, 2))
    for start in range(0, 300, 20):
        assert Counter(doc_id % 3 for _, doc_id in queue[start : start + 20]) == {
            0: 15,
            1: 5,
        }


def test_apply_mix_matches_allocated_word_counts(spark):
    texts = {
        None: " a\tb\nc d ",
        1: generate_text(1, 9),
        2: generate_text(2, 8),
        3: None,
    }
    documents = make_source_documents(
        spark, [(doc_id, text, "only") for doc_id, text in texts.items()]
    )
    mix = mix_sources(documents, [1])
    mixed_df = apply_mix(documents, mix)
    word_counts = Counter()
    for row in collect_records(mixed_df):
        assert texts[row["doc_id"]].startswith(row["text"])
        word_counts[row["doc_id"]] += len(split_words(row["text"]))
    assert (
        word_counts == Counter(keyed(mix.documents, "doc_id", "taken"))
        and mixed_df.columns == documents.columns
    )


def test_duplicate_rows_null_text_and_empty_table(spark):
    assert rows(
        mix_sources(make_source_documents(spark, [(1, "a b", "s")] * 2), [1]).documents,
        "taken",
    ) == [(2,), (4,)]
    assert rows(
        mix_sources(make_source_documents(spark, [(1, None, None)]), [1]).documents
    ) == [(1, 0, 0, 0.0, 0)]
    assert mix_sources(make_source_documents(spark, []), [1]).documents.count() == 0


@pytest.mark.parametrize("weights", [[], [-1], {"a": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(make_source_documents(spark, []), weights)
