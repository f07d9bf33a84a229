"""Test language model scores against reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from runsheet.llm import ppm, queries
from runsheet.llm.ppm import PpmModel
from runsheet.llm.scoring import UnigramModel, score_documents
from tests.llm.corpus import documents, edge_case_documents, random_text, words_of
from tests.support import records, collect_tuples


class ReferencePpm:
    """Byte-by-byte reference implementation of PPM method C with full exclusion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.follows = defaultdict(Counter)
        for context, byte in (step for text in texts for step in self.steps(text)):
            for start in range(order + 1):
                self.follows[context[start:]][byte] += 1

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        data = b"\n" * self.order + " ".join(words_of(text)).encode() + b"\n"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                b: n
                for b, n in self.follows[context[start:]].items()
                if b not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra"], 2)
    for context in (b"ra", b"xa", b"zz"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "head_units"), [(0, 1000), (2, 0), (6, 40)])
def test_ppm_escapes_and_exclusions_match_reference_across_head_sizes(
    spark, monkeypatch, order, head_units
):
    monkeypatch.setattr(ppm, "WINDOW_BYTES", 50)
    train_texts = ["Abracadabra abra\t cadabra", "École", None, random_text(1, 150)]
    texts = [*train_texts, "abrx cadabrc", "école 語", "", random_text(2, 60)]
    model = PpmModel(documents(spark, *train_texts), order)
    scores_df = score_documents(
        documents(spark, *texts), head_units=head_units, ppm=model
    )
    expected = list(map(ReferencePpm(train_texts, order).score, texts))
    assert [
        score for _, score in collect_tuples(scores_df, "doc_id", "ppm.log10p")
    ] == pytest.approx(expected)


def test_edge_case_documents_with_empty_training_set(spark):
    empty_df = documents(spark)
    docs = edge_case_documents(spark)
    scores_df = score_documents(
        docs, words=UnigramModel(empty_df), ppm=PpmModel(empty_df, 2)
    )
    expected = sorted(
        (doc_id or 0, len(" ".join(words_of(text))) + 1, len(words_of(text)) + 1)
        for doc_id, text in collect_tuples(docs, "doc_id", "text")
    )
    rows = records(scores_df)
    assert (
        sorted(
            (r["doc_id"] or 0, r["ppm"]["n_units"], r["words"]["n_units"]) for r in rows
        )
        == expected
    )
    for row in rows:
        assert row["ppm"]["log10p"] == pytest.approx(
            -row["ppm"]["n_units"] * math.log10(256)
        )
        assert row["words"]["n_seen"] == row["words"]["log10p"] == 0


def test_sample_document_scores_match_reference(spark, data_folder):
    tables_dir = data_folder / "sf0.001"
    rows = pq.read_table(tables_dir / "documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"] for row in rows}
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    counts = Counter(
        token for text in train_texts.values() for token in [*words_of(text), None]
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    reference_ppm = ReferencePpm(list(train_texts.values()), 4)
    scored_rows = records(queries.language_model_scores(spark, str(tables_dir)))
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        text = texts[row["doc_id"]]
        frequencies = [counts[token] for token in [*words_of(text), None]]
        assert row["held_out"] == (row["doc_id"] not in train_texts)
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            len(frequencies) - frequencies.count(0),
        )
        assert row["train_tokens"] == counts.total()
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.1) / denominator) for n in frequencies)
        )
        assert row["score"] == pytest.approx(reference_ppm.score(text))
