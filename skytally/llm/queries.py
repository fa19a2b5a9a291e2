"""Predefined corpus queries over a dataset directory, with equivalent reference SQL where possible.

Depending on the query, the directory must contain ``documents.parquet``, ``labels.parquet``,
``benchmark.parquet``, ``embeddings.parquet`` or ``pages.parquet``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from skytally.llm import recipe
from skytally.llm.chunk_dedup import remove_repeated_chunks
from skytally.llm.decontamination import find_contamination
from skytally.llm.documents import document_key
from skytally.llm.embedding_dedup import find_near_duplicates
from skytally.llm.jaccard_join import jaccard_join
from skytally.llm.secret_scan import RULES
from skytally.llm.spans import total_length
from skytally.llm.suffix_dedup import remove_repeated_strings
from skytally.llm.toxicity import score_toxicity
from skytally.llm.warc import read_archive, write_archive
from skytally.sources.dataset import table_path
from skytally.sources.scratch import ScratchFolder

_LOWERCASE_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS_SQL = f"regexp_extract_all({_LOWERCASE_SQL}, '{{}}+')"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 200-byte substrings, and a digest of the rest."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts of those that look live or are widely copied examples.

    A span covers the rule's full match, so for an assignment it starts at the variable name.
    """
    docs = read_table(spark, data_dir, "documents")
    rule_number = array_position(lit([rule.kind for rule in RULES]), col("kind"))
    start = col("match_start").alias("start")
    secret = struct(
        start, rule_number.alias("rule"), "kind", "end", "tentative", "verdict"
    )
    secrets_by_doc = (
        recipe.secrets_by_source(docs)
        .groupBy("doc")
        .agg(sort_array(collect_list(secret)).alias("secrets"))
    )
    secrets = coalesce("secrets", array())

    def count_secrets(field: str, value: str) -> Column:
        return (
            size(F.filter(secrets, lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return (
        docs.select(document_key())
        .join(secrets_by_doc, "doc", "left")
        .select(
            "doc.doc_id",
            *(count_secrets("kind", rule.kind) for rule in RULES if not rule.tentative),
            sha2(
                format_spans(F.filter(secrets, lambda span: ~span.tentative)), 256
            ).alias("base_sha256"),
            format_spans(secrets).alias("spans"),
            count_secrets("verdict", "live"),
            count_secrets("verdict", "example"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL.format(_ALPHANUMERIC)} AS words FROM documents),
     items AS (SELECT item_id, {_WORDS_SQL.format(_ALPHANUMERIC)} AS words FROM benchmark),
     windows AS (SELECT item_id, least(len(words), 13) AS size,
                        unnest([words[i : i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
                 FROM items WHERE len(words) > 0),
     places AS (SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
                       unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
                FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)),
     hits AS (SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
              FROM (SELECT *, unnest(range(start, start + size)) AS word FROM places JOIN windows USING (passage))
              GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, recipe.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classes of embeddings that a cosine of 0.93 links within a label, with the audited recall of the links."""
    result = find_near_duplicates(read_table(spark, data_dir, "embeddings"))
    return result.rows.withColumn("audited_recall", lit(result.recall))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by their five-word shingles at a Jaccard similarity threshold of 0.75."""
    clusters = jaccard_join(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE
     docs AS (SELECT doc_id, {_WORDS_SQL.format(_NOT_WHITE_SPACE)} AS words FROM documents),
     sets AS (SELECT doc_id, list_distinct([array_to_string(words[i : i + 4], ' ')
                                            FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS own
              FROM docs),
     postings AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
     links AS MATERIALIZED (
         SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle) WHERE a.doc_id <> b.doc_id
         GROUP BY ALL HAVING 100 * count(*) >= 75 * (max(a.size) + max(b.size) - count(*))),
     reached AS (SELECT doc_id, doc_id AS target FROM docs
                 UNION SELECT links.doc_id, target FROM links JOIN reached ON other = reached.doc_id)
SELECT doc_id, len(own) AS n_shingles, (SELECT min(target) FROM reached WHERE doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = sets.doc_id) AS n_links
FROM sets
"""


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks that appear in an earlier document, and report how much was removed from each document."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_chunks",
        total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        "text",
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled in each epoch of the standard mixture, with their sort keys."""
    mixture = recipe.build_standard_mixture(read_table(spark, data_dir, "documents"))
    return mixture.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "draw"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in the shared scratch folder and read back its record metadata."""
    archive_dir = ScratchFolder(spark, "archive").path
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archive(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
             IF(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""
