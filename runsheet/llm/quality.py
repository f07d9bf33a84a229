"""Quality rules: per-document text metrics and per-host boilerplate removal.

Menus, footers and cookie notices recur across the documents of a host. They are detected by
counting distinct documents per host and line, and a document that consists of little else is
rejected. Only built-in Spark functions are used, and lines are aggregated by hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.arrays import array_sum, let, index_range
from runsheet.llm.documents import (
    document_key,
    text_or_empty,
    with_lookup_columns,
    with_struct_fields,
)
from runsheet.llm.lines import lines_of, without_lines
from runsheet.operators.joins import join_lookup, broadcast_if_small
from runsheet.session import materialise_parquet

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate if it appears in more than `line_share` of its host's documents. That
    threshold is at least `few_documents` for small hosts and capped at `many_documents` for large
    ones.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    line_share: float = 0.005
    few_documents: int = 5
    many_documents: int = 1000
    min_chars_left: int = 40
    min_percent_left: int = 20


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add metrics computed over the full `text`, splitting words on ASCII whitespace.

    Adds `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_dup_lines`, the
    non-blank lines that duplicate an earlier line; and `n_repeat_words`, the words covered by a
    5-gram that occurs more than once. All are 0 for a null text.
    """
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(F.filter(lines_of(text), _has_word), _count_duplicates),
            "n_repeat_words": let(_word_ngrams(words), _repeated_words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(
        docs, let(F.array_remove(F.split(text, WHITESPACE), ""), compute_metrics)
    )


def remove_boilerplate(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Add `clean_text`, `n_boilerplate_lines`, `boilerplate_chars` and `depleted`.

    Lines are compared after normalising case, whitespace and numbers. Blank lines are always kept.
    A document is `depleted` if at least one line was removed and too little text remains.

    Rows with the same `doc_id` count as one document, as do all rows with a null `doc_id`. Null
    hosts are grouped as one host. A null text stays null. Texts are shuffled only if `clean_text`
    is used.
    """
    removals = (
        _boilerplate_lines(docs, thresholds, host_col)
        .groupBy("key", "chars")
        .agg(F.collect_set(F.struct("line_no", "line_chars")).alias("lines"))
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        removed_chars = array_sum(removal["lines"]["line_chars"])
        remaining_chars = removal["chars"] - removed_chars
        is_depleted = (remaining_chars < thresholds.min_chars_left) | (
            100 * remaining_chars < thresholds.min_percent_left * removal["chars"]
        )
        return {
            "clean_text": without_lines(F.col("text"), removal["lines"]["line_no"]),
            "n_boilerplate_lines": F.zeroifnull(F.array_size(removal["lines"])).cast(
                "long"
            ),
            "boilerplate_chars": F.zeroifnull(removed_chars),
            "depleted": F.coalesce(is_depleted, F.lit(False)),
        }

    return with_lookup_columns(
        docs, document_key(host_col), removals, build_output_columns
    )


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Add the columns of `with_text_metrics` and `remove_boilerplate`, plus two flags.

    `base_failed` is true if the text is too short (null counts as empty) or too repetitive. `kept`
    is true if the document is neither `base_failed` nor `depleted`.
    """
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    return remove_boilerplate(
        with_text_metrics(docs), thresholds, host_col
    ).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~F.col("depleted")}
    )


def _has_word(line: Column) -> Column:
    return line.rlike(NON_WHITESPACE)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier one."""
    return F.size(values) - F.size(F.array_distinct(values))


def _word_ngrams(words: Column) -> Column:
    starts = index_range(F.size(words) - WINDOW_WORDS + 1)
    return F.transform(
        starts, lambda i: F.concat_ws(" ", F.slice(words, i + 1, WINDOW_WORDS))
    )


def _repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent, which avoids quadratic time on very long texts.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS))

        return array_sum(F.transform(starts, count_new_words))

    entries = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
    )
    n_covered = let(
        let(F.sort_array(entries), find_duplicate_starts), count_covered_words
    )
    return F.when(_count_duplicates(windows) > 0, n_covered).otherwise(0)


def _normalise_line(line: Column) -> Column:
    # Skip single spaces: they make up nearly all whitespace and need no replacement.
    collapsed = F.regexp_replace(line, rf"{WHITESPACE}(?:{WHITESPACE}+|(?<!\x20))", " ")
    return F.regexp_replace(F.lower(F.trim(collapsed)), "[0-9]+", "0")


def _boilerplate_lines(
    docs: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    """Return the lines to remove, with the `key` and length of their document."""
    host_hash = F.xxhash64(host_col).alias("host")
    text_length = F.length("text").cast("long").alias("chars")
    lines = materialise_parquet(
        docs.select(document_key(host_col).alias("key"), host_hash, text_length, "text")
        .select(
            "key",
            "host",
            "chars",
            F.posexplode(lines_of(F.col("text"))).alias("at", "line"),
        )
        .filter(_has_word(F.col("line")))
        .select(
            "key",
            "host",
            "chars",
            F.col("at").alias("line_no"),
            F.length("line").alias("line_chars"),
            F.xxhash64(_normalise_line(F.col("line"))).alias("line"),
        ),
        "host-lines",
    )
    raw_limit = thresholds.line_share * F.count("*")
    limit = F.least(
        F.greatest(raw_limit, F.lit(thresholds.few_documents)),
        F.lit(thresholds.many_documents),
    )
    host_limits = (
        docs.select(host_hash, "doc_id")
        .distinct()
        .groupBy("host")
        .agg(limit.alias("limit"))
    )
    candidates = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("key.id").alias("documents"))
        .filter(
            F.col("documents")
            > min(thresholds.few_documents, thresholds.many_documents)
        )
    )
    boilerplate = join_lookup(candidates, host_limits, ["host"]).filter(
        F.col("documents") > F.col("limit")
    )
    boilerplate = broadcast_if_small(
        materialise_parquet(boilerplate.select("host", "line"), "boilerplate")
    )
    return join_lookup(lines, boilerplate, ["host", "line"], "left_semi")
