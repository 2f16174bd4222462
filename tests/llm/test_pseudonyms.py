"""Tests for format-preserving pseudonymization. All addresses, numbers, dates and keys here are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from folioguard.llm import queries
from folioguard.llm.feistel import FeistelCycle
from folioguard.llm.pseudonyms import pseudonymize, depseudonymize, replace_pii
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text, read_sample_rows
from tests.support import keyed, rows

KEY = b"made-up key"
FORWARD = FeistelCycle(KEY)
BACK = FeistelCycle(KEY, step=-1)
PII_SAMPLES = {
    "email": ["Ada.Lovelace+1@mail.example.org", "zoé@example.fr"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "secret": ["0123456789abcdef0123456789abcdef"],
    "ip_address": ["192.0.2.17"],
    "date": ["2024-02-29", "31.12.1999", "25/03/2001", "03/04/2001"],
    "ssn": ["123-45-6789"],
    "card": ["4111 1111 1111 1111", "378282246310005"],
    "phone": ["(212) 555-0187", "212-555-0187", "+44 20 7946 0958"],
}


def shape(value: str) -> str:
    return re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "0", value))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 256])
def test_feistel_cycle_is_permutation_without_fixed_points(size):
    permuted = [FORWARD.number(value, size, "kind") for value in range(size)]
    assert sorted(permuted) == list(range(size)) and all(
        output != value for value, output in enumerate(permuted)
    )
    assert [BACK.number(output, size, "kind") for output in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in PII_SAMPLES.items() for value in values],
)
def test_pseudonym_preserves_format_and_passes_validation(kind, value):
    text, spans = replace_pii(f"📎 {value}.", FORWARD)
    assert spans == [(kind, 2, len(value))]
    assert value not in text and shape(text) == shape(f"📎 {value}.")
    assert replace_pii(text, BACK) == (f"📎 {value}.", spans)
    assert replace_pii(f"📎 {value}.", FeistelCycle(b"another key"))[0] != text


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-29",
        "999.1.1.1",
        "1.2.3.4.5",
        "000-12-3456",
        "DE00370400440532013000",
        "1234567890123",
        "3.14",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert replace_pii(text, FORWARD) == (text, [])


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_is_consistent_across_formats(day):
    pseudonym = date.fromisoformat(replace_pii(day.isoformat(), FORWARD)[0])
    assert replace_pii(f"{day:%d.%m.%Y}", FORWARD)[0] == f"{pseudonym:%d.%m.%Y}"


def test_pseudonymize_is_deterministic_and_preserves_other_text_and_columns(spark):
    card = "4111 1111 1111 1111"
    texts = [
        card,
        card,
        card.replace(" ", "-"),
        f"{generate_text(1, 400_000)} {card}",
        *EDGE_CASE_TEXTS,
    ]
    documents = corpus(spark, texts)
    pseudonymized_df = pseudonymize(documents, KEY)
    first, second, dashed, long_text, *others = (
        text for _, text in rows(pseudonymized_df, "doc_id", "text")
    )
    assert (
        card != first == second == dashed.replace("-", " ") == long_text[-len(card) :]
    )
    assert others == EDGE_CASE_TEXTS and pseudonymized_df.columns == [
        *documents.columns,
        "pii_spans",
    ]
    assert rows(depseudonymize(pseudonymized_df, KEY), "doc_id", "text") == list(
        enumerate(texts)
    )


def test_accepts_empty_table_and_rejects_empty_key(spark):
    assert pseudonymize(corpus(spark, []), KEY).count() == 0
    with pytest.raises(ValueError, match="secret key"):
        pseudonymize(corpus(spark, []), b"")


def test_sample_pseudonymization_replaces_all_emails_and_round_trips(
    spark, sample_folder
):
    before = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_folder, "documents")
    }
    pseudonymized_df = queries.pseudonymized_documents(spark, sample_folder)
    after = keyed(pseudonymized_df, "doc_id", "text")
    emails = [
        (doc_id, email)
        for doc_id, text in before.items()
        for email in re.findall(r"\S+@\S+\.\w+", text)
    ]
    assert emails and not any(email in after[doc_id] for doc_id, email in emails)
    assert (
        keyed(
            depseudonymize(pseudonymized_df, queries.DEMO_KEY.encode()),
            "doc_id",
            "text",
        )
        == before
    )
