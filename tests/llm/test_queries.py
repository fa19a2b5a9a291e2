"""Check the predefined corpus queries on the sample dataset against SQL, brute force or held-out labels."""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
import pytest

from skytally.llm import queries, recipe
from skytally.llm.__main__ import main
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.llm import brute_force


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(
        connect(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["contamination", "near duplicates", "archive"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_repeated_strings_match_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (removed_spans, kept_bytes) in zip(
            texts.items(), brute_force.remove_repeated_substrings(texts.values(), 200)
        )
    ]
    assert_same_rows(queries.repeated_strings(spark, sample_dir), expected)


def test_secret_spans_match_brute_force(spark, sample_dir, texts):
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        secrets = brute_force.find_base_secrets(texts[row.doc_id], whole_match=True)
        expected_spans = [":".join(map(str, secret)) for secret in secrets]
        kinds = [secret[0] for secret in secrets]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(kinds.count, ("assign", "access", "hex"))
        )
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(row.spans.split(","))


def test_assignment_span_covers_full_match(spark, tmp_path):
    # The token is a dummy value.
    row = (1, '😀 Token = "0123456789abcdef" passwd=short', "en", "web")
    docs = spark.createDataFrame(
        [row], "doc_id BIGINT, text STRING, lang STRING, source STRING"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (actual,) = queries.secret_spans(spark, str(tmp_path)).collect()
    spans = "assign:2:27,hex:11:27"
    assert actual[:6] == (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans)


def test_toxicity_auc_and_accuracy_on_held_out_labels(spark, sample_dir, texts):
    scored = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert len(scored) == len(texts) and scored.score.between(0, 1).all()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    toxic_scores, clean_scores = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.9
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95


def test_cli_writes_mixture_with_default_weights(spark, sample_dir, texts, tmp_path):
    main(["training_mixture", sample_dir, str(tmp_path / "mixture")])
    mixed = pd.read_parquet(tmp_path / "mixture")
    assert mixed.n_tokens.sum() == pytest.approx(
        sum(len(text.split()) for text in texts.values()), rel=0.02
    )
    for column, weights in [
        ("domain", recipe.DOMAIN_WEIGHTS),
        ("lang", recipe.LANGUAGE_WEIGHTS),
    ]:
        assert dict(
            mixed.groupby(column).n_tokens.sum() / mixed.n_tokens.sum()
        ) == pytest.approx(weights, abs=0.03)
