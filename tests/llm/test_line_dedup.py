"""Tests for line deduplication against a brute-force all-pairs reference. Inline texts are synthetic."""

from folioguard.llm import queries
from folioguard.llm.line_dedup import dedup_lines, drop_repeated_lines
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
from tests.support import keyed, rows


def brute_force_line_dedup(texts: list) -> list[tuple]:
    doc_lines = [[] if text is None else text.split("\n") for text in texts]
    lines_by_key = {
        (doc_id, n): line
        for doc_id, lines in enumerate(doc_lines)
        for n, line in enumerate(lines)
        if split_words(line)
    }
    roots = cluster_by_jaccard(
        {key: make_shingles(line, 8) for key, line in lines_by_key.items()}
    )
    duplicates = {key for key in lines_by_key if roots[key] != key}
    deduped = [
        [line for n, line in enumerate(lines) if (doc_id, n) not in duplicates]
        for doc_id, lines in enumerate(doc_lines)
    ]
    return [
        (
            doc_id,
            None if texts[doc_id] is None else "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
        for doc_id, (lines, kept_lines) in enumerate(
            zip(doc_lines, deduped, strict=True)
        )
    ]


def test_removes_exact_and_near_duplicate_lines_within_and_across_documents(spark):
    footers = [edited(generate_text(1, 50), seed, seed % 6) for seed in range(60)]
    texts = [
        f"{generate_text(100 + n, 12)}\n\n{footer}\nMenu\n"
        for n, footer in enumerate(footers)
    ]
    long_text = generate_text(2, 20_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{generate_text(3)}\n{generate_text(3)}!\n \n{generate_text(3)}",
    ]
    texts += [
        long_text,
        edited(long_text, 1, 9),
        long_text[:70_000],
        "-" * 12,
        "-" * 900,
        "buy now " * 3,
        "buy now " * 400,
    ]
    deduped_df = dedup_lines(corpus(spark, texts))
    assert rows(
        deduped_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == brute_force_line_dedup(texts)


def test_deduplicates_document_with_many_lines(spark):
    lines = [str(i % 30_000) for i in range(90_000)]
    assert rows(dedup_lines(corpus(spark, ["\n".join(lines)])), "text") == [
        ("\n".join(lines[:30_000]),)
    ]


def test_drops_document_only_when_all_lines_are_removed(spark):
    texts = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "b\n\na"),
        (3, "b\nc"),
        (4, None),
        (5, " "),
        (None, "a"),
    ]
    documents = corpus(spark, texts)
    deduped_df = drop_repeated_lines(documents)
    assert deduped_df.columns == documents.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "a"),
        (1, "a\nb"),
        (1, "a\nb"),
        (3, "c"),
        (4, None),
        (5, " "),
    ]


def test_empty_table(spark):
    assert dedup_lines(corpus(spark, [])).count() == 0


def test_sample_output_lines_are_unique_and_only_duplicates_are_removed(
    spark, sample_folder
):
    def get_nonblank_lines(texts):
        return [
            line
            for text in texts
            for line in (text or "").split("\n")
            if split_words(line)
        ]

    documents = read_sample_rows(sample_folder, "documents")
    before = {
        line: make_shingles(line, 8)
        for line in get_nonblank_lines(row["text"] for row in documents)
    }
    after = get_nonblank_lines(
        keyed(
            queries.deduplicated_lines(spark, sample_folder), "doc_id", "text"
        ).values()
    )
    assert len(set(after)) == len(after) < len(before)
    for removed in (before[line] for line in before.keys() - after):
        candidates = (
            other
            for other in before.values()
            if other is not removed and 0.8 <= len(other) / len(removed) <= 1.25
        )
        assert any(
            9 * len(removed & other) >= 4 * (len(removed) + len(other))
            for other in candidates
        )
