"""Queries that run the corpus operators with production settings on a directory of tables."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.llm import bpe
from runsheet.llm.decontamination import find_contamination
from runsheet.llm.documents import in_fold, read_corpus_table, read_documents
from runsheet.llm.languages import identify_languages, learn_profiles
from runsheet.llm.licences import scan_licences, train_licence_model
from runsheet.llm.line_dedup import deduplicate_lines
from runsheet.llm.near_dedup import group_near_duplicates
from runsheet.llm.pii import pseudonymise
from runsheet.llm.ppm import PpmModel
from runsheet.llm.quality import apply_quality_rules
from runsheet.llm.scoring import UnigramModel, score_documents
from runsheet.llm.urls import ALLOW, BLOCK, filter_urls

PSEUDONYM_SECRET = "spark.runsheet.pseudonymSecret"
TRIAL_SECRET = "public key for trial runs"

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def licence_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return the licence families of each document and the paragraphs that declare them."""
    docs = read_documents(spark, tables)
    scanned = scan_licences(docs, train_licence_model(docs))
    return scanned.select("doc_id", "licence", "confidence", "licences", "notices")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's allow or block verdict under `URL_RULES`, with the matching rule."""
    rule_map = F.map_from_arrays(
        F.lit(list(URL_RULES)), F.lit(list(URL_RULES.values()))
    )
    rules = spark.range(0, 1, 1, 1).select(F.explode(rule_map).alias("rule", "verdict"))
    pages = read_corpus_table(spark, tables, "pages")
    return filter_urls(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def bpe_round_trip(
    spark: SparkSession, tables: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of ids and bytes."""
    vocabulary = bpe.Vocabulary(spark, rank_file)
    encoded = bpe.encode(read_documents(spark, tables), vocabulary)
    return bpe.decode(encoded, vocabulary, pack=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicates, linking documents with word-bigram Jaccard similarity of 80% or more."""
    return group_near_duplicates(read_documents(spark, tables), width=2)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate statistics and whether it is kept."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    boilerplate_cols = ["n_boilerplate_lines", "boilerplate_chars", "depleted"]
    flagged = apply_quality_rules(read_documents(spark, tables))
    return flagged.select(
        "doc_id", *metric_cols, "base_failed", "kept", *boilerplate_cols
    )


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, tables)
    is_held_out = in_fold(2, 4)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a digest of the kept text."""
    return deduplicate_lines(read_documents(spark, tables)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Replace PII in each text with pseudonyms keyed by the secret in the session config."""
    secret = spark.conf.get(PSEUDONYM_SECRET, None)
    if not secret:
        warnings.warn(
            f"Anyone can undo these pseudonyms; set {PSEUDONYM_SECRET}", stacklevel=2
        )
    pseudonymised = pseudonymise(
        read_documents(spark, tables), (secret or TRIAL_SECRET).encode()
    )
    n_findings = F.size("findings").cast("long").alias("n_findings")
    return pseudonymised.select("doc_id", "text", n_findings, "findings")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the log10 probability of each document under PPM and a unigram baseline.

    Both models are trained with a tenth of the documents held out.
    """
    docs = read_documents(spark, tables)
    is_held_out = in_fold(0, 10)
    train_docs = docs.filter(~is_held_out)
    baseline = UnigramModel(train_docs)
    return score_documents(docs, base=baseline, ppm=PpmModel(train_docs)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("base.n_units").alias("n_tokens"),
        F.col("base.n_seen").alias("n_known"),
        F.lit(baseline.tokens).cast("long").alias("train_tokens"),
        F.col("base.log10p").alias("base_score"),
        F.col("ppm.log10p").alias("score"),
        (-F.col("ppm.log10p") * F.log2(F.lit(10)) / F.col("ppm.n_units")).alias(
            "bits_per_byte"
        ),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items matched."""
    benchmark = read_corpus_table(spark, tables, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(read_documents(spark, tables), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
