"""Pipeline that builds a training mixture from raw documents in five :mod:`skytally.llm` stages.

Each stage takes the Spark session, the output of the previous stage, and the dataset directory, which
contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Every stage except the last
preserves the input columns. All stages accept empty input.

    spark-submit corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from skytally.llm import recipe
from skytally.llm.decontamination import find_contamination
from skytally.llm.documents import without
from skytally.llm.jaccard_join import jaccard_join, keep_first_per_cluster
from skytally.llm.queries import read_table
from skytally.llm.secret_scan import redact
from skytally.llm.toxicity import score_toxicity
from skytally.session import session_builder
from skytally.sources.scratch import ScratchFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on ``labels``. Nothing is dropped if no label is toxic.

    Null and empty texts are scored as out-of-vocabulary text. Duplicate rows get the same score.
    """
    model = recipe.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < recipe.TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words are not clustered."""
    return keep_first_per_cluster(docs, jaccard_join(docs, count_links=False))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text. Texts without words are kept."""
    return without(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied examples. All rows are kept; those with nothing to redact are unchanged."""
    return redact(docs, recipe.secrets_by_source(docs).filter("verdict != 'example'"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the standard weights. A null language or source forms its own group."""
    return recipe.build_standard_mixture(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each output in the shared scratch directory."""
    scratch = ScratchFolder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    previous_name = None
    for name, stage in STAGES:
        docs = scratch.store(name, stage(spark, docs, sf_dir))
        if previous_name:
            scratch.remove(previous_name)
        previous_name = name
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument("dataset_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    session = session_builder("corpus-pipeline").getOrCreate()
    run(session, arguments.dataset_folder).write.parquet(arguments.output_folder)
