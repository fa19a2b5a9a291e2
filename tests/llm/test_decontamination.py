from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from skytally.llm.arrays import mix64
from skytally.llm.decontamination import find_contamination, winnow
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_documents,
    make_text,
    with_conflicting_columns,
    words,
)

BENCHMARK_WORDS = words(40, "item")
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[20:])),
    (2, "Short, item!"),
    (3, "lonely"),
    (4, make_text(10, "ten")),
    (5, None),
    (6, "?!"),
    (7, "ha " * 20),
    (8, " ".join(words(300, "binary", vocabulary=2))),
    (None, make_text(15, "unnamed item")),
]


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id BIGINT, text STRING").coalesce(2)
    )


def make_corpus() -> list[tuple]:
    rng, texts = random.Random(1), []
    for seed in range(60):
        start = rng.randrange(28)
        passage = " ".join(
            BENCHMARK_WORDS[start : start + rng.choice([8, 12, 13, 14, 25])]
        )
        texts.append(
            f"{make_text(rng.randrange(4), seed)} {passage} {make_text(rng.randrange(4), -seed)}"
        )
    texts += [
        " ".join(BENCHMARK_WORDS[:13] + words(padding, "padding"))
        for padding in (247, 248)
    ]
    texts += [
        ", ".join(BENCHMARK_WORDS).upper(),
        " ".join(BENCHMARK_WORDS[:7]),
        " ".join(BENCHMARK_WORDS[7:14]),
        "a SHORT item",
        "short items",
    ]
    texts += [
        "lonely",
        "lonelyé",
        f"x {make_text(10, 'ten')} y",
        make_text(9, "ten"),
        "ha " * 12,
        "ha " * 500,
    ]
    texts += [
        make_text(15, "unnamed item"),
        " ".join(words(2000, "other binary", vocabulary=2)),
    ]
    return [*enumerate(texts), *edge_case_documents(), (None, "lonely"), (0, texts[0])]


def test_winnow_covers_every_window_and_drops_most_ngrams():
    positions, _ = winnow(mix64(np.arange(5000, dtype=np.uint64)), span=13, gram=8)
    assert (
        positions[0] < 6
        and np.diff(positions).max() <= 6
        and positions[-1] >= 5000 - 13
    )
    assert len(positions) < 0.32 * 5000


@pytest.mark.parametrize("window, gram", [(13, 8), (13, 13), (9, 2)])
def test_contamination_matches_brute_force(spark, window, gram):
    expected = Counter()
    for doc_id, text in make_corpus():
        n_words, spans, item_ids = brute_force.contamination(
            text, BENCHMARK_ITEMS, window
        )
        n_matched = sum(end - start for start, end in spans)
        expected[
            doc_id, n_words, n_matched, spans, item_ids, 0 < n_words <= 20 * n_matched
        ] += 1
    result_df = find_contamination(
        documents(spark, make_corpus()), benchmark(spark, BENCHMARK_ITEMS), window, gram
    )
    assert to_multiset(result_df.drop("doc"), "*") == expected


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "lonely")]), benchmark(spark, [])
    )
    assert to_multiset(result_df.drop("doc"), "*") == {(1, 1, 0, (), (), False): 1}
