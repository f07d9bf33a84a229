"""Test PII pseudonymisation. All names, numbers and keys here are synthetic test data."""

import re
from datetime import date

import pytest

from runsheet.llm import queries
from runsheet.llm.documents import read_documents
from runsheet.llm.feistel import Permutation
from runsheet.llm.pii import Pseudonyms, pseudonymise, restore
from tests.llm.corpus import documents, edge_case_documents
from tests.support import collect_dict, setting, collect_tuples

KEY = b"a key for tests"
PII_SAMPLES = [
    ("email", "Jo.doe+7@mail.example.com"),
    ("card", "4111111111111111"),
    ("card", "5500-0000-0000-0004"),
    ("card", "3782 822463 10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "+1 (048) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("ipv4", "203.0.113.42"),
    ("date", "2024-02-29"),
    ("date", "02/29/2024"),
    ("date", "29.02.2024"),
]


def pseudonymise_text(text: str, key: bytes = KEY) -> str:
    return Pseudonyms(key).rewrite(text)[0]


def passes_luhn(number: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in number[-2::-2])
    return sum(map(int, number[::-2] + doubled)) % 10 == 0


def format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


@pytest.mark.parametrize("size", [2, 10, 97, 1000])
def test_step_is_a_permutation_without_fixed_points(size):
    permutation = Permutation(KEY, "test", size)
    outputs = [permutation.step(value, 1) for value in range(size)]
    assert (
        sorted(outputs)
        == [permutation.step(permuted, -1) for permuted in outputs]
        == list(range(size))
    )
    assert all(permuted != value for value, permuted in enumerate(outputs))


@pytest.mark.parametrize(("kind", "value"), PII_SAMPLES)
def test_pseudonym_is_a_different_valid_value_with_same_format(kind, value):
    text, findings = Pseudonyms(KEY).rewrite(f"é: {value}.")
    assert findings == [(kind, 3, 3 + len(value))]
    assert value not in text and format_mask(text) == format_mask(f"é: {value}.")
    assert Pseudonyms(KEY, steps=-1).rewrite(text) == (f"é: {value}.", findings)
    assert pseudonymise_text(value, b"another key") != pseudonymise_text(value)


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 GB83 WEST 1234 5698 7654 32",
        "666-05-1120 078-00-1120 (102) 555-0143",
        "256.1.1.1 1.2.3.4.5 01.2.3.4 version 2.0.",
        "2023-02-29 13/13/2020 1850-01-01",
        "a4111111111111111 4111111111111111f user@localhost",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert Pseudonyms(KEY).rewrite(text) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymise_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymise_text("4111111111111111")
    assert pseudonymise_text("JO@EXAMPLE.COM").lower() == pseudonymise_text(
        "jo@example.com"
    )
    assert (
        pseudonymise_text("+1 (202) 555-0143")[-8:]
        == pseudonymise_text("202-555-0143")[-8:]
    )
    pseudonym_date = date.fromisoformat(pseudonymise_text("2024-02-09T10:00")[:10])
    assert (
        pseudonymise_text("2/9/2024")
        == f"{pseudonym_date.month}/{pseudonym_date.day}/{pseudonym_date.year}"
        != "2/9/2024"
    )


def test_pseudonyms_are_consistent_across_documents_and_reversible(spark):
    texts = [
        "mail jo@example.com",
        "x" * 500_000 + " jo@example.com",
        "nothing in 2020",
    ]
    docs = documents(spark, *texts).repartition(3)
    pseudonymised_df = pseudonymise(docs, KEY)
    pseudonym = pseudonymise_text("jo@example.com")
    assert list(collect_dict(pseudonymised_df, "doc_id", "text").values()) == [
        text.replace("jo@example.com", pseudonym) for text in texts
    ]
    assert collect_tuples(
        restore(pseudonymised_df, KEY).drop("findings")
    ) == collect_tuples(docs)


def test_edge_case_documents_are_unchanged(spark):
    docs = edge_case_documents(spark)
    pseudonymised_df = pseudonymise(docs, KEY)
    assert collect_tuples(pseudonymised_df.drop("findings")) == collect_tuples(
        docs.drop("findings")
    )
    assert collect_tuples(pseudonymised_df, "findings") == [([],)] * 9


def test_replaces_all_pii_in_sample_documents(spark, data_folder):
    tables_dir = str(data_folder / "sf0.01")
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    with setting(spark, queries.PSEUDONYM_SECRET, KEY.decode()):
        after = collect_dict(
            queries.pseudonymised_documents(spark, tables_dir), "doc_id", "text"
        )
    before = collect_dict(read_documents(spark, tables_dir), "doc_id", "text")
    assert before != after
    for doc_id, text in before.items():
        pii_values = [
            v for v in pii_pattern.findall(text) if not v.isdigit() or passes_luhn(v)
        ]
        assert not any(value in after[doc_id] for value in pii_values)
        assert pii_values or after[doc_id] == text
