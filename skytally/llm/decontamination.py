"""Benchmark contamination detection in training documents using winnowing.

In every ``window`` consecutive words, the n-gram of ``gram`` words with the smallest hash is selected as a
fingerprint (Schleimer, Wilkerson and Aiken, 2003). Two texts that share a window therefore share a fingerprint
at the same offset within it. Document and benchmark fingerprints are joined, and each match is extended word
by word to find the full overlap, so the result is exact and unaffected by hash collisions.

The corpus is scanned once and never shuffled. A Bloom filter of the benchmark's fingerprints (at most 32 MB)
drops nearly all non-matching fingerprints before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from skytally.llm.arrays import ngram_hashes, sliding_minima, iter_text_slices
from skytally.llm.documents import document_key, utf8_bytes
from skytally.llm.spans import merge_spans, total_length
from skytally.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts
from skytally.sources.scratch import ScratchFolder

_BLOOM_CELL_BOUNDS = 1 << 16, 1 << 22
_BLOOM_BIT_SHIFTS = 0, 6, 12
_BLOOM_CELL_SHIFT = 18

_FINGERPRINT_TYPE = pa.struct(
    {
        "span": pa.int32(),
        "hash": pa.int64(),
        "position": pa.int64(),
        "gram": pa.binary(),
        "before": pa.list_(pa.binary()),
        "after": pa.list_(pa.binary()),
    }
)
_WINNOW_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "fingerprints": pa.list_(_FINGERPRINT_TYPE)}
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Find the words in each row of ``docs`` that overlap with a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word matches
    if it is part of ``window`` consecutive words shared with an item, or of a full occurrence of a shorter item.

    Returns ``doc``, ``doc_id``, ``n_words``, ``n_hit``, ``passages`` (word offsets of the maximal matching runs,
    end exclusive), ``item_ids`` (sorted) and ``contaminated`` (true if at least one word and at least
    ``min_percent`` percent of all words match). Null and empty texts have no words in either input. Duplicate
    documents each get an output row. Items that share an id are listed once; an item with a null id still
    produces matches but is not listed.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    scratch = ScratchFolder(docs.sparkSession, "contamination")
    items = scratch.store(
        "items",
        benchmark.select("item_id", inline(_winnow_items(window, gram).fingerprints))
        .drop("position")
        .distinct(),
    )
    winnowed = docs.select(
        document_key(), _winnow_documents(items, gram).alias("winnowed")
    )
    probes = scratch.store("probes", winnowed.select("doc", "winnowed.*"))
    matches = (
        _join_and_extend_matches(
            probes.select("doc", inline("fingerprints")), items, gram
        )
        .groupBy("doc")
        .agg(
            collect_set(struct("start", "end")).alias("hits"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .select("doc", merge_spans("hits").alias("passages"), "item_ids")
    )
    n_hit = col("n_hit")
    return (
        probes.join(matches, "doc", "left")
        .select(
            "doc",
            "doc.doc_id",
            "n_words",
            coalesce(total_length("passages"), lit(0)).alias("n_hit"),
            *(coalesce(name, array()).alias(name) for name in ("passages", "item_ids")),
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
    )


def _join_and_extend_matches(
    probes: DataFrame, items: DataFrame, gram: int
) -> DataFrame:
    """Join on fingerprint, extend each match in both directions, and keep matches of at least ``span`` words."""

    def count_matching_words(side: str) -> Column:
        is_equal = zip_with(
            side,
            f"item_{side}",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return array_position(array_append(is_equal, False), False) - 1

    items = items.withColumnsRenamed({"before": "item_before", "after": "item_after"})
    return (
        probes.join(items, ["span", "hash", "gram"])
        .withColumn("start", col("position") - count_matching_words("before"))
        .withColumn(
            "end",
            col("position") + least("span", lit(gram)) + count_matching_words("after"),
        )
        .where(col("end") - col("start") >= col("span"))
    )


def _winnow_items(window: int, gram: int) -> Column:
    """Fingerprint each benchmark item, using the smaller of ``window`` and its word count as the ``span``."""

    def select_ngrams(
        words: TokenizedTexts,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        spans = np.minimum(np.diff(words.bounds), window)
        for span in set(spans.tolist()) - {0}:
            positions, hashes = winnow(words.hashes, span, gram)
            span_mask = spans[words.text_of(positions)] == span
            yield span, positions[span_mask], hashes[span_mask]

    return _fingerprints(select_ngrams, gram)


def _winnow_documents(items: DataFrame, gram: int) -> Column:
    """Fingerprint each document for every span in ``items``, keeping fingerprints that pass the Bloom filter."""
    span_counts = dict(items.groupBy("span").count().collect())
    bloom_filter = items.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, sum(span_counts.values()))
    )

    def select_ngrams(
        words: TokenizedTexts,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for span in span_counts:
            positions, hashes = winnow(words.hashes, span, gram)
            is_candidate = _bloom_might_contain(bloom_filter.value, hashes)
            yield span, positions[is_candidate], hashes[is_candidate]

    return _fingerprints(select_ngrams, gram)


def winnow(
    word_hashes: np.ndarray, span: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of n-grams that have the minimum hash in some window of ``span`` words."""
    ngram_size = min(span, gram)
    hashes = ngram_hashes(word_hashes, ngram_size)
    minima = sliding_minima(hashes, span - ngram_size + 1)
    is_selected = np.zeros(len(hashes), bool)
    for offset in range(span - ngram_size + 1):
        offset_slice = slice(offset, offset + len(minima))
        is_selected[offset_slice] |= hashes[offset_slice] == minima
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions]


def _fingerprints(select_ngrams, gram: int) -> Column:
    """Extract the selected n-grams of ``text``, each with enough context words on either side to cover a span."""

    def build_rows(words: TokenizedTexts) -> list[dict]:
        rows = [
            {"n_words": count, "fingerprints": []}
            for count in np.diff(words.bounds).tolist()
        ]
        for span, positions, hashes in select_ngrams(words):
            ngram_size = min(span, gram)
            for start, hash_value, text_idx in zip(
                positions.tolist(), hashes.view(np.int64), words.text_of(positions)
            ):
                text_start, text_end = words.bounds[text_idx : text_idx + 2]
                if start + ngram_size <= text_end:
                    ngram = b" ".join(words.spelled(start, start + ngram_size))
                    before = words.spelled(
                        max(text_start, start + ngram_size - span), start
                    )[::-1]
                    after = words.spelled(
                        start + ngram_size, min(text_end, start + span)
                    )
                    rows[text_idx]["fingerprints"].append(
                        (span, hash_value, start - text_start, ngram, before, after)
                    )
        return rows

    @arrow_udf(from_arrow_type(_WINNOW_RESULT_TYPE))
    def extract_fingerprints(texts: pa.Array) -> pa.Array:
        rows = [
            row
            for _, chunk in iter_text_slices(texts)
            for row in build_rows(TokenizedTexts(chunk, PUNCTUATION_TRANSLATION))
        ]
        return pa.array(rows, _WINNOW_RESULT_TYPE)

    return extract_fingerprints(utf8_bytes())


def _build_bloom_filter(items: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a blocked Bloom filter of 64-bit cells, where each hash sets three bits in a single cell."""
    n_cells = int(np.clip(1 << (4 * n_fingerprints).bit_length(), *_BLOOM_CELL_BOUNDS))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    cell_idx = shiftright("hash", _BLOOM_CELL_SHIFT).bitwiseAND(n_cells - 1)
    nonzero_cells = (
        items.groupBy(cell_idx.alias("cell"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _bloom_might_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = cells[((hashes >> _BLOOM_CELL_SHIFT) & (len(cells) - 1)).view(np.int64)]
    return (
        np.bitwise_and.reduce(
            [cell >> ((hashes >> shift) & 63) for shift in _BLOOM_BIT_SHIFTS]
        )
        & 1
        == 1
    )
