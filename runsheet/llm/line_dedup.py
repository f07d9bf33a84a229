"""Incremental line-level deduplication across documents.

Previously seen lines are stored as runs of hashes, each bucketed and sorted by hash. A new batch is
reduced to one row per line and sort-merge anti-joined with the runs; the result becomes a new run.
Existing runs are read as bucketed tables, so only the batch is shuffled. When a level reaches
`fanout` runs, they are compacted into one run on the next level, keeping the run count logarithmic.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.functions.text import lower_ascii, strip
from runsheet.llm.documents import (
    MAX_DOC_ID,
    document_key,
    text_or_empty,
    with_lookup_columns,
)
from runsheet.llm.lines import lines_of, without_lines
from runsheet.session import (
    resolve_output_folder,
    get_shuffle_partitions,
    materialise_parquet,
)
from runsheet.sinks.folders import Folder

MIN_KEY_CHARS = 10
# With a 128-bit hash, no collisions are expected even across a trillion lines.
HASH_COLUMNS = ["high", "low"]
RUN_SCHEMA = "high bigint, low bigint, owner bigint"


class LineIndex:
    """Persistent index mapping each line hash seen so far to the document that owns it.

    Each batch is committed atomically as one edition, so an interrupted batch changes nothing.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, fanout: int = 4
    ):
        if fanout < 2:
            raise ValueError("Compaction merges at least two runs")
        self.spark = spark
        self.folder = Folder(spark, resolve_output_folder(spark, folder, "line-index"))
        self.fanout = fanout

    def deduplicate(
        self, docs: DataFrame, *, batches: int = 1, min_chars: int = MIN_KEY_CHARS
    ) -> DataFrame:
        """Add `kept_text`, `n_lines` and `n_dropped` to the documents, and index their lines.

        A line's key is the line trimmed of ASCII whitespace, with A-Z lower-cased. A key of at
        least `min_chars` code points is owned by the smallest `doc_id` in the first call that
        contains it. The line is removed from other documents; its owner keeps every occurrence.

        Rows with the same `doc_id` count as one document, and null IDs sort last, so reprocessing
        the same documents is idempotent. A null text counts as one empty line. Documents are
        processed in `batches` ID ranges, which bounds the size of each shuffle without affecting
        the result.
        """
        lines = materialise_parquet(_line_hashes(docs, min_chars), "line-hashes")
        duplicates = [
            self._add(lines.filter(in_range)) for in_range in _id_ranges(lines, batches)
        ]
        duplicates_by_doc = reduce(DataFrame.union, duplicates).groupBy("key")

        def build_output_columns(matched: Column) -> dict[str, Column]:
            return {
                "kept_text": without_lines(text_or_empty(), matched["lines"]),
                "n_lines": F.size(lines_of(text_or_empty())).cast("long"),
                "n_dropped": F.zeroifnull(F.array_size(matched["lines"])).cast("long"),
            }

        dropped_lines = duplicates_by_doc.agg(F.collect_set("line_no").alias("lines"))
        return with_lookup_columns(
            docs, document_key(), dropped_lines, build_output_columns
        )

    def levels(self) -> dict[int, int]:
        """Return the compaction level of each active run, keyed by batch ID, newest first."""
        levels = {}
        batch_id = self.folder.last_edition_number()
        while batch_id:
            level, previous_id = map(
                int, self.folder.edition(batch_id).read_note("place").split()
            )
            levels[batch_id], batch_id = level, previous_id
        return levels

    def _add(self, lines: DataFrame) -> DataFrame:
        """Commit a batch as a new run, and return its lines that are owned by other documents."""
        levels = self.levels()
        runs = {
            run_id: self._read(self.folder.edition(run_id), "run") for run_id in levels
        }
        batch_id = max(levels, default=0) + 1
        candidates = lines.groupBy(*HASH_COLUMNS).agg(F.min("owner").alias("owner"))
        level, runs_to_merge = self._compaction(levels)
        with self.folder.publishing_edition(batch_id) as staging:
            name = "batch" if runs_to_merge else "run"
            self._write(
                reduce(_drop_conflicting_claims, runs.values(), candidates),
                staging,
                name,
            )
            if runs_to_merge:
                parts = [
                    self._read(staging, name),
                    *(runs[run_id] for run_id in runs_to_merge),
                ]
                self._write(reduce(DataFrame.union, parts), staging, "run")
            staging.write_note(
                "place", f"{level} {max(levels.keys() - runs_to_merge, default=0)}"
            )
        owners = self._read(self.folder.edition(batch_id), name)
        # Including the document ID in the join key avoids skew from very common lines.
        return lines.join(owners, [*HASH_COLUMNS, "owner"], "left_anti").select(
            "key", "line_no"
        )

    def _compaction(self, levels: dict[int, int]) -> tuple[int, list[int]]:
        """Return the next run's target level and the IDs of the runs to merge into it."""
        level, runs_to_merge = 0, []
        while (
            len(level_runs := [run for run in levels if levels[run] == level])
            >= self.fanout - 1
        ):
            level, runs_to_merge = level + 1, runs_to_merge + level_runs
        return level, runs_to_merge

    def _write(self, run: DataFrame, edition: Folder, name: str) -> None:
        buckets = get_shuffle_partitions(self.spark)
        writer = (
            run.repartition(buckets, *HASH_COLUMNS)
            .write.bucketBy(buckets, *HASH_COLUMNS)
            .sortBy(*HASH_COLUMNS)
        )
        with self._table_name() as table:
            writer.saveAsTable(table, format="parquet", path=(edition / name).uri)
        edition.write_note(f"{name}-buckets", str(buckets))

    def _read(self, edition: Folder, name: str) -> DataFrame:
        buckets = int(edition.read_note(f"{name}-buckets"))
        hash_cols = ", ".join(HASH_COLUMNS)
        location = (edition / name).uri.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet CLUSTERED BY ({hash_cols}) "
                f"SORTED BY ({hash_cols}) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark stores bucketing metadata only in the catalog. Dropping the table keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def deduplicate_lines(
    docs: DataFrame, *, batches: int = 3, fanout: int = 2
) -> DataFrame:
    """Run `LineIndex.deduplicate` on a standalone corpus, with a new index in the shared folder."""
    return LineIndex(docs.sparkSession, fanout=fanout).deduplicate(
        docs, batches=batches
    )


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(document_key().alias("key"), "text").select(
        "key",
        F.posexplode(F.transform(lines_of(F.col("text")), strip)).alias(
            "line_no", "line"
        ),
    )
    return (
        lines.filter(F.length("line") >= min_chars)
        .withColumn("line", lower_ascii(F.col("line")))
        .select(
            "key",
            "line_no",
            F.xxhash64("line").alias("high"),
            F.xxhash64(F.lit("low"), "line").alias("low"),
            F.col("key.id").alias("owner"),
        )
    )


def _id_ranges(lines: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split all IDs into ascending ranges with similar line counts."""
    quantiles = [batch / batches for batch in range(1, batches)]
    splits = (
        lines.agg(F.approx_percentile("owner", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    upper_bounds = sorted({*(splits or []), MAX_DOC_ID})
    lower_bounds = [-MAX_DOC_ID - 1, *(upper + 1 for upper in upper_bounds)]
    return [
        F.col("owner").between(lower, upper)
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def _drop_conflicting_claims(claims: DataFrame, run: DataFrame) -> DataFrame:
    """Drop rows from `claims` whose line hash has a different owner in `run`."""
    existing = run.toDF(*(f"run_{name}" for name in run.columns)).hint("merge")
    same_line = [F.col(name) == F.col(f"run_{name}") for name in HASH_COLUMNS]
    return claims.join(
        existing, [*same_line, F.col("owner") != F.col("run_owner")], "left_anti"
    )
