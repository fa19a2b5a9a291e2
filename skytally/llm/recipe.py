"""Default settings for a corpus with ``lang`` and ``source`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, octet_length, when

from skytally.llm.mixing import MixtureLevel, mix_sources, word_count
from skytally.llm.secret_scan import find_secrets
from skytally.llm.toxicity import ToxicityModel, fit_toxicity

DOMAIN_WEIGHTS = {"note": 0.05, "article": 0.70, "long_form": 0.25}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02

TOXICITY_THRESHOLD = 0.5

_ARTICLE_BYTES = 500, 10_000


def length_domain() -> Column:
    """Bucket texts by byte length into note, article or long-form, to control the context lengths a model sees."""
    n_bytes = octet_length("text")
    return (
        when(n_bytes >= _ARTICLE_BYTES[1], "long_form")
        .when(n_bytes >= _ARTICLE_BYTES[0], "article")
        .otherwise("note")
    )


def build_standard_mixture(docs: DataFrame) -> DataFrame:
    """Resample ``docs`` to the same total word count, weighted by domain and language, with equal source weights.

    Adds ``domain``, ``n_tokens``, ``epoch`` and ``draw``; a document has one row per epoch that samples it.
    """
    levels = [
        MixtureLevel(col("domain"), DOMAIN_WEIGHTS),
        MixtureLevel(col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel(col("source")),
    ]
    enriched_docs = docs.withColumns(
        {"domain": length_domain(), "n_tokens": word_count()}
    )
    return mix_sources(enriched_docs, levels, col("n_tokens")).documents.drop("leaf")


def secrets_by_source(docs: DataFrame) -> DataFrame:
    """Scan ``docs`` for secrets, treating each source as an owner with one repository per language."""
    return find_secrets(docs, repository=col("lang"), owner=col("source"))


def is_held_out() -> Column:
    """Flag the 20% of ids whose labels are held out for classifier evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity classifier on the labels outside the holdout set."""
    return fit_toxicity(docs, labels.filter(~is_held_out()))
