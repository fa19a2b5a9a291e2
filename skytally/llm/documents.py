"""Document keys and helpers for joining per-document results back to their source rows.

A document table has an integer ``doc_id`` and a ``text``. Both are nullable and ids need not be unique,
so results use a composite key of the id and a hash of the text. Operators shuffle only these keys and
results; the texts are not moved until they have to be modified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from skytally.sources.scratch import broadcast_if_small, materialize

_MAX_ID = 2**63 - 1


def document_key() -> Column:
    """Return the join key ``doc``, which is never null and is equal only for rows with the same id and text."""
    # Match the exact type read back from Parquet, so joins need no cast and preserve partitioning.
    return (
        struct("doc_id", xxhash64("text"))
        .cast("STRUCT<doc_id: BIGINT, text_hash: BIGINT>")
        .alias("doc")
    )


def seniority() -> Column:
    """Return a sort key that orders rows by ``doc.doc_id``, nulls last."""
    return coalesce("doc.doc_id", lit(_MAX_ID))


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Add the ``doc`` key and nest all input columns in a ``row`` struct to avoid collisions with internal columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Reverse :func:`pack_rows` and add ``result_columns``, replacing any existing columns of the same name."""
    row = col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys in ``rejected``."""
    rejected_keys = broadcast_if_small(
        materialize(rejected.select("doc").distinct(), "rejected")
    )
    return unpack_rows(pack_rows(docs).join(rejected_keys, "doc", "left_anti"))
