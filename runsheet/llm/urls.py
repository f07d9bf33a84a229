"""Allow or block URLs using a trie of reversed host labels and path segments.

A rule is a host followed by a path prefix, such as `example.com/en/`. It matches URLs on that host
or any subdomain whose path starts with the prefix. Matching a URL takes one trie traversal
regardless of the number of rules, and the pages are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runsheet.functions.text import lower_ascii
from runsheet.llm.batches import make_batch_udf
from runsheet.llm.documents import unused_column_name, with_struct_fields
from runsheet.session import materialise_parquet

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "rule string, verdict string"

# A matching rule. The greater tuple takes precedence, and "block" sorts after "allow".
Match = tuple[int, int, str, str]
MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"

# A node maps labels or segments to child nodes. These sentinel keys cannot collide with a string.
# PATHS holds a host's paths; ENDINGS holds a directory's rules, by the suffix after the last slash.
PATHS, ENDINGS = 0, 1


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a trie from (host, path, verdict) rules. An empty host matches every host."""
    trie = {}
    for host, path, verdict in rules:
        *directories, suffix = path.split("/")
        node = trie
        for key in [*_reversed_host_labels(host), PATHS, *directories, ENDINGS]:
            node = node.setdefault(key, {})
        match = (len(host + path), len(host), verdict, host + path)
        matches_by_suffix = node.setdefault(len(suffix), {})
        matches_by_suffix[suffix] = max(match, matches_by_suffix.get(suffix, match))
    return trie


def find_best_match(trie: dict, host: str, path: str) -> Match | None:
    """Return the matching rule with the highest precedence, or None if no rule matches."""
    segments = path.split("/")
    matches = (
        matches_by_suffix[segment[:length]]
        for host_node in _walk_trie(trie, _reversed_host_labels(host))
        for path_node, segment in zip(
            _walk_trie(host_node.get(PATHS, {}), segments), segments
        )
        for length, matches_by_suffix in path_node.get(ENDINGS, {}).items()
        if segment[:length] in matches_by_suffix
    )
    return max(matches, default=None)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    trie_chars: int = 2_000_000,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the best matching `rule` and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased, and the
    path from there to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `RULE_SCHEMA`; rows with a null or an unknown verdict are ignored. The longest rule
    takes precedence, with ties going to the longer host, then to `block`. If no rule matches,
    `rule` is null and the verdict is `default`. Each broadcast trie holds up to about `trie_chars`
    characters of rules. Larger rule sets are applied one partition at a time, with the same result.
    """
    parsed = with_struct_fields(
        pages, _parse_host_and_path(F.col("url"), r"://([^/?#]*)([^?#]*)")
    )
    match_col = unused_column_name(parsed)
    with_match = parsed.withColumn(
        match_col, F.lit(None).cast(f"struct<{MATCH_SCHEMA}>")
    )
    for i, partition in enumerate(_partition_rules(rules, trie_chars)):
        with_match = materialise_parquet(with_match, "urls") if i else with_match
        with_match = with_match.withColumn(
            match_col, F.greatest(match_col, _match_column(partition))
        )
    best_match = F.col(match_col)
    return with_match.withColumns(
        {
            "rule": best_match["rule"],
            "verdict": F.coalesce(best_match["verdict"], F.lit(default)),
        }
    ).drop(match_col)


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _walk_trie(node: dict, keys: list[str]) -> Iterator[dict]:
    """Yield `node` and its descendants along `keys`, stopping at the first missing key."""
    yield node
    for key in keys:
        if (node := node.get(key)) is None:
            return
        yield node


def _parse_host_and_path(text: Column, pattern: str) -> Column:
    host, path = (
        F.regexp_extract(F.coalesce(text, F.lit("")), pattern, group)
        for group in (1, 2)
    )
    return F.struct(lower_ascii(host).alias("host"), path.alias("path"))


def _partition_rules(rules: DataFrame, trie_chars: int) -> list[DataFrame]:
    valid_rules = rules.filter(
        F.col("rule").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    total_chars = valid_rules.agg(F.sum(F.length("rule") + 1)).first()[0] or 0
    n_partitions = math.ceil(total_chars / trie_chars)
    parsed = with_struct_fields(
        valid_rules, _parse_host_and_path(F.col("rule"), r"(?s)([^/]*)(.*)")
    )
    return [
        parsed.filter(F.pmod(F.xxhash64("rule"), n_partitions) == i).select(
            "host", "path", "verdict"
        )
        for i in range(n_partitions)
    ]


def _match_column(rules: DataFrame) -> Column:
    spark = rules.sparkSession
    broadcast_trie = spark.sparkContext.broadcast(build_trie(rules.collect()))

    def match_batch(urls: pa.StructArray) -> Iterator[Match | None]:
        hosts, paths = (field.to_pylist() for field in urls.flatten())
        return (
            find_best_match(broadcast_trie.value, host, path)
            for host, path in zip(hosts, paths)
        )

    return make_batch_udf(spark, MATCH_SCHEMA, match_batch)(F.struct("host", "path"))
