"""Tests for tokenization, cutting-stock planning and sequence packing. Inline texts are synthetic."""

import zlib
from collections import defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from folioguard.llm import queries
from folioguard.llm.cutting_stock import best_pattern, plan_patterns, solve_relaxation
from folioguard.llm.packing import assemble_sequences, pack_documents, tokenizer_file
from folioguard.llm.tokens import BatchTokenizer
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text, read_sample_rows
from tests.support import keyed, random_texts, collect_records

TEXT_FRAGMENTS = [
    *"aAZé ß İΣς\n\t.,'s1 \x85\x1ć 📎",
    "The",
    "'LL",
    "<|endoftext|>",
    "<|Endoftext|>",
    ". ",
    ", ",
]


def reference_token_ids(texts, name=queries.VOCABULARY):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def group_and_sort_pieces(pieces, group_key, offset_key):
    """Group pieces and sort them by offset, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        groups[piece[group_key]].append(piece)
    for group in groups.values():
        assert [piece[offset_key] for piece in group] == [
            0,
            *accumulate(piece["length"] for piece in group),
        ][:-1]
    return groups


def sequence_lengths(pieces):
    sequences = group_and_sort_pieces(pieces, "sequence_id", "offset")
    assert sorted(sequences) == list(range(len(sequences)))
    return [
        sum(piece["length"] for piece in sequence) for sequence in sequences.values()
    ]


@pytest.mark.parametrize(
    ("name", "reuses_words"), [(queries.VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_batch_tokenizer_matches_reference_ids(name, reuses_words):
    texts = random_texts(TEXT_FRAGMENTS, count=20_000)
    tokenizer = BatchTokenizer(Path(tokenizer_file(name)).read_text())
    assert tokenizer.reuses_words == reuses_words
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        texts, name
    )


@given(st.lists(st.floats(-1, 1), min_size=1, max_size=7))
def test_knapsack_finds_optimal_pattern(prices):
    sizes = np.arange(1, len(prices) + 1)
    patterns = [
        counts for counts in product(*(range(len(sizes) // size + 1) for size in sizes))
    ]
    best = best_pattern(np.array(prices))
    assert best @ sizes <= len(sizes)
    assert best @ prices == pytest.approx(
        max(
            np.dot(pattern, prices)
            for pattern in patterns
            if pattern @ sizes <= len(sizes)
        )
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 3, 40, 10**9]), min_size=1, max_size=24))
def test_plan_meets_demand_exactly_and_is_near_lp_optimum(counts):
    demand = np.array(counts)
    sizes = np.arange(1, len(counts) + 1)
    plan = plan_patterns(demand)
    assert (sum(pattern * repeats for pattern, repeats in plan) == demand).all()
    assert all(pattern @ sizes <= len(sizes) for pattern, _ in plan)
    assert sum(repeats for _, repeats in plan) <= solve_relaxation(demand)[
        1
    ].sum() + np.count_nonzero(demand)


def test_plan_outperforms_first_fit_decreasing():
    demand = np.zeros(10, np.int64)
    demand[[3, 2]] = 600, 1200
    assert sum(repeats for _, repeats in plan_patterns(demand)) == 600


def test_padded_sequences_preserve_token_ids_of_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 99,
        "a " * 100,
        generate_text(1, 30_000),
        *[generate_text(2, 17)] * 40,
    ]
    packed_df = pack_documents(
        corpus(spark, texts),
        tokenizer_file(queries.VOCABULARY),
        end_id=1,
        sequence_length=100,
    )
    pieces = collect_records(packed_df)
    sequences = keyed(assemble_sequences(packed_df, -1, 100), "sequence_id", "ids")
    for doc_id, doc_pieces in group_and_sort_pieces(pieces, "doc_id", "start").items():
        token_chunks = [
            sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
            for piece in doc_pieces
        ]
        assert sum(token_chunks, []) == [*reference_token_ids([texts[doc_id]])[0], 1]
    assert {piece["doc_id"] for piece in pieces} == set(range(len(texts)))
    assert max(sequence_lengths(pieces)) == 100 and set(
        map(len, sequences.values())
    ) == {100}


def test_splits_documents_to_avoid_excessive_padding(spark):
    documents = corpus(spark, [(7, "a " * 59)] * 30 + [(None, "a " * 59)] * 20)
    pieces = collect_records(
        pack_documents(
            documents, tokenizer_file(queries.VOCABULARY), end_id=1, sequence_length=100
        )
    )
    assert sequence_lengths(pieces) == [100] * 30


def test_empty_table(spark):
    assert queries.packing_manifest(corpus(spark, [])).count() == 0


def test_sample_packing_preserves_all_tokens_with_little_padding(spark, sample_folder):
    documents = read_sample_rows(sample_folder, "documents")
    pieces = collect_records(queries.packed_pieces(spark, sample_folder))
    pieces_by_doc = group_and_sort_pieces(pieces, "doc_id", "start")
    for document, ids in zip(
        documents, reference_token_ids(row["text"] for row in documents), strict=True
    ):
        doc_pieces, ids_with_eos = pieces_by_doc[document["doc_id"]], np.array(
            [*ids, 1], "<u4"
        )
        assert (
            sum(piece["length"] for piece in doc_pieces)
            == doc_pieces[0]["doc_tokens"]
            == len(ids_with_eos)
        )
        assert all(
            piece["ids_crc32"]
            == zlib.crc32(ids_with_eos[piece["start"] :][: piece["length"]])
            for piece in doc_pieces
        )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) >= 0.99 * 2048 * len(lengths)
