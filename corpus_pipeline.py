"""Corpus pipeline: language filtering, line dedup, near-dedup, decontamination and tokenization.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All but the
last return the `documents` schema and drop any extra columns. Empty input produces empty output.
See the operators in `runsheet.llm` for how edge-case rows are handled.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.text import strip
from runsheet.llm import bpe
from runsheet.llm.decontamination import drop_contaminated
from runsheet.llm.documents import (
    DOCUMENT_COLUMNS,
    read_corpus_table,
    read_documents,
    text_or_empty,
)
from runsheet.llm.languages import identify_languages, learn_profiles
from runsheet.llm.line_dedup import deduplicate_lines
from runsheet.llm.near_dedup import drop_near_duplicates
from runsheet.session import build_session, resolve_output_folder
from runsheet.sinks.folders import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in `docs`.

    A missing or incorrect label does not cause a document to be dropped, and is left unchanged.
    """
    identified = identify_languages(docs, learn_profiles(docs))
    return identified.filter("accepted").select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also occur in a document with a lower id, dropping documents left blank.

    `n_chars` is recomputed from the new text. Documents with no lines removed are unchanged.
    """
    changed = F.col("n_dropped") > 0
    kept_text = F.col("kept_text")
    updated_columns = {
        "text": F.when(changed, kept_text).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.length(kept_text)).otherwise(F.col("n_chars")),
    }
    deduplicated = deduplicate_lines(docs).filter(~changed | (strip(kept_text) != ""))
    return deduplicated.withColumns(updated_columns).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or a shorter item in full."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text as `token_ids`. `lossless` is true if decoding restores its bytes.

    Only invalid UTF-8 fails the round trip. Null text produces no tokens.
    """
    vocabulary = bpe.Vocabulary(spark)
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty().cast("binary")).alias("lossless"),
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final result.

    Each stage is checkpointed to `<output>/<name>/documents.parquet`, which the next stage reads.
    Rerunning with the same `output` resumes after the last completed stage.
    """
    output_dir = Folder(spark, resolve_output_folder(spark, output, "corpus"))
    input_dir = sf_dir
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            with output_dir.publishing(name) as staging_dir:
                result = stage(spark, read_documents(spark, input_dir), sf_dir)
                result.write.parquet((staging_dir / "documents.parquet").path)
        input_dir = (output_dir / name).path
    return read_corpus_table(spark, input_dir, "documents")


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus-pipeline"), *sys.argv[1:])
