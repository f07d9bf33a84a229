"""Small synthetic corpora for the tests."""

import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = """
    _spare0 _spare1 _fields id key row col pos line lines line_no host path rule verdict score size
    count unit words kept component shingles span number chunk token_ids findings notices
""".split()


def documents(spark: SparkSession, *texts: str | None | dict) -> DataFrame:
    """Create a documents DataFrame from texts or partial row dicts, with IDs starting at 1."""
    rows = [text if isinstance(text, dict) else {"text": text} for text in texts]
    defaults = {"lang": "en", "source": "site"}
    return create_df(
        spark,
        SCHEMA,
        [{"doc_id": n, **defaults, **row} for n, row in enumerate(rows, 1)],
    )


def random_text(seed: object, num_words: int) -> str:
    """Generate random words, with negligible overlap between different seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and long texts, duplicates and column name collisions."""
    duplicate = {"doc_id": 7, "text": random_text("repeated", 30)}
    docs = documents(
        spark,
        None,
        "",
        " \t\n\r\n",
        "\n".join(random_text(line_no, 10) for line_no in range(6000)),
        {"text": random_text("unlabelled", 30), "lang": None, "source": None},
        {"doc_id": None, "text": random_text("anonymous", 30)},
        duplicate,
        duplicate,
        {"doc_id": 7, "text": random_text("same id", 30)},
    )
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write tables as Parquet in the layout the queries expect."""
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
