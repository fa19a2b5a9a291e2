"""Small synthetic corpora. All words are generated for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "row",
    "node",
    "first",
    "start",
    "end",
    "spans",
    "count",
    "group",
    "digest",
    "tokens",
    "a.b",
)


def words(n_words: int, seed, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(n_words)]


def make_text(n_words: int, seed) -> str:
    return " ".join(words(n_words, seed))


def edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank, very long and non-ASCII text, null and duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (9004, make_text(40_000, "long")),
        (9005, "Äpfel 😀 中文 \x00 ÉTÉ été " + make_text(30, "accents")),
        (9006, make_text(60, "repeated")),
        (9006, make_text(60, "repeated")),
        (9007, make_text(60, "one")),
        (9007, make_text(60, "other")),
        (None, make_text(60, "unnamed")),
        (None, None),
        (-3, "x" * 3000),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("theirs").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(3)
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns into a multiset of rows, converting arrays to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(to_hashable(row) for row in df.select(*columns).collect())
