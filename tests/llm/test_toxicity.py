"""Tests for the toxicity classifier. All insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from skytally.llm import toxicity
from skytally.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_documents,
    make_text,
    with_conflicting_columns,
    words,
)


def example(doc_id: int) -> tuple[str, int]:
    """Return (text, label). A unigram, bigram or skip-gram marks toxic text; clean text may have the pairs reversed."""
    rng = random.Random(doc_id)
    tokens = words(40, f"text{doc_id}", vocabulary=300)
    is_toxic = rng.random() < 0.3
    filler = rng.choice(tokens)
    phrases = (
        ["grunkle", "soggy turnip", f"go {filler} yourself"]
        if is_toxic
        else ["turnip soggy", "yourself go", ""]
    )
    tokens.insert(rng.randrange(40), rng.choice(phrases))
    return " ".join(tokens), int(is_toxic)


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id BIGINT, toxic INT").coalesce(2)
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [(doc_id, example(doc_id)[0]) for doc_id in range(3000)]
        + edge_case_documents(),
    )


@pytest.fixture(scope="module")
def known(spark):
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9006, 0),
        (9006, 0),
        (9004, 7),
        (123456, 1),
    ]
    return labels(
        spark,
        [(doc_id, example(doc_id)[1]) for doc_id in range(2400)] + edge_case_labels,
    )


@pytest.fixture(scope="module")
def model(docs, known):
    return fit_toxicity(docs, known)


def held_out_accuracy(docs, model) -> float:
    scored = score_toxicity(
        docs.filter("doc_id BETWEEN 2400 AND 2999"), model
    ).collect()
    return np.mean([(row.score >= 0.5) == example(row.doc_id)[1] for row in scored])


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(docs, model):
    assert held_out_accuracy(docs, model) >= 0.98
    assert len(model.features) < 500


def test_sharded_training_with_state_averaging_maintains_accuracy(
    docs, known, monkeypatch
):
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_SHARD", 700)
    assert held_out_accuracy(docs, fit_toxicity(docs, known)) >= 0.98


def test_model_is_unchanged_by_repartitioning_and_save_load(
    spark, docs, known, model, tmp_path
):
    fit_toxicity(docs.repartition(5), known.repartition(3)).save(
        spark, str(tmp_path / "model")
    )
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert loaded.features.tolist() == model.features.tolist()
    assert [*loaded.weights, loaded.intercept] == pytest.approx(
        [*model.weights, model.intercept]
    )


def test_edge_case_rows_are_scored_independently_on_full_text(spark, model):
    rows = [
        *edge_case_documents(),
        (1, make_text(40_000, "long") + " GRUNKLE!"),
        (2, "soggy"),
        (3, "turnip"),
    ]
    scored = score_toxicity(
        documents(spark, rows).withColumnRenamed("node", "score").coalesce(1), model
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    scores = {row.doc_id: row.score for row in scored}
    assert scores[9001] == scores[9002] == scores[9003] < 0.5
    assert scores[1] > scores[9004] and max(scores[2], scores[3]) < 0.5


@pytest.mark.parametrize(
    "rows", [[], [(1, 0), (2, 0)]], ids=["no labels", "no toxic labels"]
)
def test_predicts_non_toxic_without_positive_labels(spark, docs, rows):
    scored = score_toxicity(docs, fit_toxicity(docs, labels(spark, rows)))
    assert max(score for (score,) in to_multiset(scored, "score")) < 0.5


def test_empty_input_returns_no_rows(spark, known):
    empty_docs = documents(spark, [])
    assert (
        score_toxicity(
            empty_docs, fit_toxicity(empty_docs, known, TrainingConfig(max_examples=10))
        ).collect()
        == []
    )
