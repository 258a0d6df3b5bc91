"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that operators use internally, added to test inputs to check for name collisions.
CONFLICTING_COLUMNS = (
    "chunk",
    "key",
    "score",
    "size",
    "words",
    "digest",
    "n_tokens",
    "host",
    "_salt",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate deterministic text of synthetic words built from ``syllables``."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def replace_words(text: str, replacements: dict[int, str]) -> str:
    """Replace the words at the given positions in ``text``."""
    return " ".join(replacements.get(n, word) for n, word in enumerate(text.split()))


def near_duplicates_with_different_footers() -> list[tuple]:
    """Return equal-length near-duplicates 0 and 1, plus unrelated texts sharing their footers.

    The unrelated texts make both footers frequent in the corpus.
    """
    footers = [" ".join(f"{name}{n}" for n in range(10)) for name in ("left", "right")]
    return [(n, f"{generate_text(max(n, 1), 200)} {footers[n % 2]}") for n in range(10)]


def table(spark: SparkSession, rows: list[tuple], **column_types: str) -> DataFrame:
    """Create a three-partition DataFrame from ``rows`` with ``CONFLICTING_COLUMNS`` added."""
    columns = [
        pa.array([row[n] for row in rows], dtype)
        for n, dtype in enumerate(column_types.values())
    ]
    df = spark.createDataFrame(pa.table(columns, list(column_types))).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in column_types}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a test DataFrame from ``(doc_id, text)`` rows using ``table``."""
    return table(spark, rows, doc_id="int64", text="string")


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign IDs and add null, empty, blank and non-ASCII texts, a duplicate row and a null ID."""
    rows = list(enumerate([*texts, None, "", " \t\n", "Zwölf Ärzte\x00 🙂"], start=-2))
    return [*rows, rows[0], (None, texts[0])]


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map IDs to texts. Like the operators, drop null IDs and treat null texts as empty."""
    return {doc_id: text or "" for doc_id, text in rows if doc_id is not None}
