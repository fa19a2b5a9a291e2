"""Toxicity scoring with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal (McMahan et al., 2013) uses per-feature learning rates and keeps a weight at exactly zero
until its accumulated gradient exceeds the L1 penalty. Only a few thousand weights are non-zero, so the
model is broadcast and scoring is a single pass without a shuffle.

Shards are trained in parallel from a shared state, which is averaged after each epoch.
Features are scaled by their log-count ratio (Wang and Manning, 2012); otherwise weight would be spread
across the hundreds of harmless words in a toxic document instead of going to the few toxic ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, explode, xxhash64

from skytally.llm.arrays import distinct, ngram_hashes, to_list_array, iter_text_slices
from skytally.llm.documents import utf8_bytes
from skytally.llm.storage import release_shuffles
from skytally.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts
from skytally.sources.scratch import ScratchFolder, kept_in_memory

# (size, stride) pairs for unigrams, bigrams and skip-bigrams.
NGRAM_SHAPES = (1, 1), (2, 1), (2, 2)

EXAMPLES_PER_SHARD = 8192

_SHAPE_MASK = 3
_BIGRAM_SCALE = 0.25
_PRIOR_COUNT = 10
_SHORT_TEXT_WORDS = 100
_PREFILTER_BITS = 22
_REDUCE_SLICES = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the labelled documents, which are sampled by id hash.

    The vocabulary is the ``max_features`` most frequent features found in at least ``min_toxic_examples`` toxic texts.
    A feature's learning rate is ``alpha / (beta + sqrt(sum of its squared gradients))``.
    """

    max_examples: int = 50_000
    max_features: int = 500_000
    min_toxic_examples: int = 2
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the closed-form FTRL weights for adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sparse linear model: feature hashes in ascending order, their non-zero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        row = self.features.tolist(), self.weights.tolist(), self.intercept
        schema = "features ARRAY<BIGINT>, weights ARRAY<DOUBLE>, intercept DOUBLE"
        spark.createDataFrame([row], schema).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ToxicityModel:
        row = spark.read.parquet(path).first()
        return ToxicityModel(
            np.array(row.features, np.int64), np.array(row.weights), row.intercept
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column holding the toxicity of each full ``text``, from 0 to 1.

    The score depends only on the text. Null or empty texts are scored with the intercept alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.intercept)
    )

    @arrow_udf("DOUBLE")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        features, weights, intercept = broadcast_model.value
        margins = [
            scale * weights[indices].sum()
            for indices, scale in _extract_features(texts, features)
        ]
        return pa.array(_sigmoid(np.array(margins) + intercept))

    return docs.withColumn("score", predict_toxicity(utf8_bytes()))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the texts whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null ids and other label values are ignored. Identical texts are deduplicated into one example, which is
    toxic if any of its labels is. With no toxic examples, or no examples at all, every text scores below 0.5.
    """
    spark = docs.sparkSession
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(training.max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with ScratchFolder(spark, "toxicity") as scratch:
        texts = scratch.store(
            "texts", labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        class_counts = {0: 0, 1: 0} | dict(texts.groupBy("toxic").count().collect())
        prior_log_odds = math.log((class_counts[1] + 0.5) / (class_counts[0] + 1))
        features = _build_vocabulary(texts.filter("toxic = 1"), training)
        if not len(features):
            return ToxicityModel(features, np.zeros(0), prior_log_odds)
        release_shuffles(spark)
        n_shards = math.ceil(sum(class_counts.values()) / EXAMPLES_PER_SHARD)
        with kept_in_memory(
            _build_sharded_examples(texts, features, n_shards)
        ) as examples:
            scales = _feature_scales(
                features, _sum_over_shards(examples, _count_features, len(features))
            )
            state = np.zeros((2, len(scales)))
            for _ in range(training.epochs):
                state = (
                    _sum_over_shards(
                        examples, partial(_train_epoch, training), (state, scales)
                    )
                    / n_shards
                )
    weights = training.weights(*state) * scales
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[nonzero], weights[nonzero], float(weights[-1]))


def _hash_ngrams(tokens: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of the n-grams of each shape. A hash's lowest bits encode the shape."""
    text_indices = np.repeat(np.arange(len(tokens.bounds) - 1), np.diff(tokens.bounds))
    for shape_id, (size, stride) in enumerate(NGRAM_SHAPES):
        hashes = (
            ngram_hashes(tokens.hashes, size, stride).view(np.int64) & ~_SHAPE_MASK
        ) | shape_id
        within_text = text_indices[: len(hashes)] == text_indices[(size - 1) * stride :]
        yield text_indices[: len(hashes)][within_text], hashes[within_text]


def _extract_features(
    texts: pa.Array, features: np.ndarray
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each text's indices into ``features`` and a normalisation factor that down-weights long texts."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[features >> (64 - _PREFILTER_BITS)] = True
    for _, batch in iter_text_slices(texts):
        tokens = TokenizedTexts(batch, PUNCTUATION_TRANSLATION)
        matches = []
        for text_indices, hashes in _hash_ngrams(tokens):
            candidates = np.flatnonzero(prefilter[hashes >> (64 - _PREFILTER_BITS)])
            indices = np.searchsorted(features[:-1], hashes[candidates])
            matches.append(
                ((text_indices[candidates] << 32) | indices)[
                    features[indices] == hashes[candidates]
                ]
            )
        pairs = distinct(np.concatenate(matches))
        indices_per_text = np.split(
            pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(1, len(batch)))
        )
        yield from zip(
            indices_per_text,
            np.maximum(np.diff(tokens.bounds) / _SHORT_TEXT_WORDS, 1) ** -0.25,
        )


def _build_vocabulary(toxic_texts: DataFrame, training: TrainingConfig) -> np.ndarray:
    @arrow_udf("ARRAY<BIGINT>")
    def extract_distinct_ngrams(texts: pa.Array) -> pa.Array:
        ngrams = (
            _hash_ngrams(TokenizedTexts([text.as_py()], PUNCTUATION_TRANSLATION))
            for text in texts
        )
        return to_list_array(
            [
                distinct(np.concatenate([hashes for _, hashes in by_shape]))
                for by_shape in ngrams
            ]
        )

    top_features = (
        toxic_texts.select(
            explode(extract_distinct_ngrams(utf8_bytes())).alias("feature")
        )
        .groupBy("feature")
        .count()
        .filter(col("count") >= training.min_toxic_examples)
        .orderBy(desc("count"), "feature")
        .limit(training.max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _build_sharded_examples(
    texts: DataFrame, features: np.ndarray, n_shards: int
) -> DataFrame:
    """Encode the texts as feature indices and partition them by shard once, for reuse across epochs."""
    broadcast_features = texts.sparkSession.sparkContext.broadcast(features)

    @arrow_udf("known ARRAY<INT>, scale DOUBLE")
    def encode(batch: pa.Array) -> pa.Array:
        indices, scales = zip(*_extract_features(batch, broadcast_features.value))
        return pa.StructArray.from_arrays(
            [to_list_array(indices, np.int32), pa.array(scales)], ["known", "scale"]
        )

    encoded = texts.select(
        "toxic", xxhash64("text").alias("place"), encode(utf8_bytes()).alias("example")
    )
    sharded = encoded.selectExpr(
        "toxic", "place", f"int(pmod(place, {n_shards})) AS shard", "example.*"
    )
    return sharded.repartitionById(n_shards, "shard")


def _sum_over_shards(examples: DataFrame, shard_fn: Callable, arg) -> np.ndarray:
    """Sum ``shard_fn(arg, shard)`` over all shards. Each result has two rows and one column per feature.

    The reduction runs on the executors, slice by slice, so the driver collects only one sum for any shard count.
    """
    broadcast_arg = examples.sparkSession.sparkContext.broadcast(arg)
    schema = "slice BIGINT, numbers BINARY"

    def map_shard(shard: pa.Table) -> pa.Table:
        slices = np.array_split(
            shard_fn(broadcast_arg.value, shard).ravel(), _REDUCE_SLICES
        )
        return pa.table(
            {
                "slice": range(_REDUCE_SLICES),
                "numbers": [values.tobytes() for values in slices],
            }
        )

    def reduce_slice(partials: pa.Table) -> pa.Table:
        # Sum in a fixed order so that the floating-point result is bitwise reproducible.
        total = sum(map(np.frombuffer, sorted(partials["numbers"].to_pylist())))
        return pa.table({"slice": partials["slice"][:1], "numbers": [total.tobytes()]})

    sums = (
        examples.groupBy("shard")
        .applyInArrow(map_shard, schema)
        .groupBy("slice")
        .applyInArrow(reduce_slice, schema)
    )
    buffer = b"".join(row.numbers for row in sorted(sums.collect()))
    broadcast_arg.destroy()
    return np.frombuffer(buffer).reshape(2, -1)


def _count_features(n_features: int, shard: pa.Table) -> np.ndarray:
    feature_indices = shard["known"].combine_chunks()
    labels = shard["toxic"].to_numpy()
    occurrences = (
        feature_indices.filter(labels == label).flatten().to_numpy() for label in (0, 1)
    )
    return np.array(
        [np.bincount(indices, minlength=n_features) for indices in occurrences], float
    )


def _feature_scales(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed absolute log-count ratio (bigrams down-weighted), then 1 for the intercept."""
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_clean, log_toxic = np.log(counts / class_shares + _PRIOR_COUNT)
    return np.append(
        np.abs(log_toxic - log_clean)
        * np.where(features & _SHAPE_MASK, _BIGRAM_SCALE, 1),
        1,
    )


def _train_epoch(
    training: TrainingConfig, start: tuple[np.ndarray, np.ndarray], shard: pa.Table
) -> np.ndarray:
    """Run one epoch of online FTRL updates on a shard and return the updated ``z`` and ``n`` accumulators."""
    state, scales = start[0].copy(), start[1]
    z, n = state
    shard = shard.sort_by("place")
    for feature_indices, length_scale, label in zip(
        *(shard[name].to_numpy() for name in ("known", "scale", "toxic"))
    ):
        indices = np.append(feature_indices, len(scales) - 1)
        values = scales[indices]
        values[:-1] *= length_scale
        z_old, n_old = z[indices], n[indices]
        weights = training.weights(z_old, n_old)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[indices] = n_new = n_old + gradient**2
        z[indices] = (
            z_old
            + gradient
            - (np.sqrt(n_new) - np.sqrt(n_old)) / training.alpha * weights
        )
    return state


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
