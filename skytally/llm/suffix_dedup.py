"""Remove all long substrings that occur more than once in a corpus, using sharded suffix arrays.

A suffix array only finds duplicates within its own input, so the corpus is sharded by content, not by document.
A window's *anchor* is the minimum hash over its substrings of a third of its length, and a *segment* is a run of
consecutive windows that share one occurrence of an anchor. Identical windows have identical anchors, so sharding
segments by anchor colocates them.

Segments are counted before any text is shuffled. Anchors that occur once are skipped, and identical segments are
sent to their shard only once, which handles copies and boilerplate of any frequency. Within each shard, external
induced sorting (:mod:`skytally.llm.induced_sorting`) finds the windows shared by distinct segments.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from skytally.llm.arrays import (
    change_mask,
    ngram_hashes,
    sliding_uint64,
    lengths_to_offsets,
    find_true_runs,
    sliding_minima,
    iter_text_slices,
)
from skytally.llm.documents import document_key, utf8_bytes
from skytally.llm.induced_sorting import sorted_suffixes
from skytally.llm.spans import ARROW_SPANS, remove_spans
from skytally.llm.spilling import Workspace
from skytally.llm.storage import qualify_path, release_shuffles
from skytally.session import get_shuffle_partitions
from skytally.sources.scratch import ScratchFolder

# Anchors are hashed eight bytes at a time. A third of the window keeps them sparse but longer than common phrases.
MIN_WINDOW = 3 * 8

_SEGMENT_KEY = ["anchor", "digest"]
_SEPARATOR = 256
_SEGMENTS_TYPE = pa.list_(
    pa.struct(
        {
            "anchor": pa.int64(),
            "digest": pa.int64(),
            "at": pa.int32(),
            "length": pa.int32(),
        }
    )
)
_TRIM_RESULT_TYPE = pa.struct({"removed": ARROW_SPANS, "kept": pa.binary()})


@dataclass(frozen=True)
class ShardingConfig:
    """The target average shard size and the memory limit for each array or queue in a task.

    An anchor whose distinct segments exceed ``shard_bytes`` is a hot key and is partitioned by window hash.
    """

    shard_bytes: int = 16 << 20
    memory_bytes: int = 8 << 20


def remove_repeated_strings(
    docs: DataFrame, window: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove from each UTF-8 text every ``window``-byte substring that occurs more than once in the corpus.

    All occurrences are removed. They may overlap or be in the same text, but never span two texts, and are
    detected on the original input. Each output row has ``doc``, ``doc_id``, ``n_bytes``, the merged ``removed``
    spans (end exclusive) and the ``kept`` bytes, which may start or end in the middle of a character.

    Null texts are treated as empty. IDs do not affect matching and may be null or non-unique; duplicate rows
    count as separate occurrences.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"window must be at least {MIN_WINDOW} bytes")
    spark = docs.sparkSession
    scratch = ScratchFolder(spark, "suffixes")
    texts = docs.select(document_key(), utf8_bytes().alias("text"))
    occurrences = _segments_with_repeated_anchors(texts, window, scratch)
    segments = scratch.store(
        "distinct",
        occurrences.groupBy(*_SEGMENT_KEY, "length").agg(
            count("*").alias("n_copies"), F.min(struct("doc", "at")).alias("source")
        ),
    )
    shared_anchors = scratch.store(
        "contested",
        segments.groupBy("anchor")
        .agg(count("*").alias("n_segments"), F.sum("length").alias("n_bytes"))
        .where("n_segments > 1")
        .withColumn("hot", col("n_bytes") > sharding.shard_bytes),
    )
    sources = scratch.store(
        "sources",
        segments.join(shared_anchors, "anchor")
        .groupBy("source.doc")
        .agg(
            collect_list(struct(*_SEGMENT_KEY, "hot", "source.at", "length")).alias(
                "segments"
            )
        ),
    )
    n_bytes = dict(shared_anchors.groupBy("hot").sum("n_bytes").collect())
    release_shuffles(spark)

    # Repartition once so both joins on the texts reuse the same shuffle.
    texts = texts.repartition(get_shuffle_partitions(spark), "doc")
    segment_texts = _explode_segments(texts.join(sources, "doc"))
    duplicates = segments.where("n_copies > 1").selectExpr(
        *_SEGMENT_KEY, "0 AS start", "length AS end"
    )
    duplicates = duplicates.union(
        _find_duplicate_spans(
            segment_texts.where("NOT hot"),
            n_bytes.get(False, 0),
            window,
            sharding,
            scratch,
        )
    )
    if n_bytes.get(True):
        duplicates = duplicates.union(
            _find_hot_anchor_duplicates(segment_texts.where("hot"), window, scratch)
        )
    spans = (
        occurrences.join(duplicates, _SEGMENT_KEY)
        .groupBy("doc")
        .agg(
            collect_set(expr("struct(at + start AS start, at + end AS end)")).alias(
                "spans"
            )
        )
    )
    return (
        texts.join(spans, "doc", "left")
        .withColumn(
            "trimmed",
            _trim_spans(when(col("spans").isNotNull(), col("text")), col("spans")),
        )
        .select(
            "doc",
            "doc.doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            "trimmed.removed",
            coalesce("trimmed.kept", "text").alias("kept"),
        )
    )


def split_at_anchors(texts: list[bytes], window: int) -> pa.ListArray:
    """Split each text into segments. Every window is in exactly one segment, and no segment has duplicate windows."""
    data = b"".join(texts)
    bounds = lengths_to_offsets([len(text) for text in texts])
    n_words = window // MIN_WINDOW
    hashes = ngram_hashes(
        sliding_uint64(data + bytes(window)).copy(), n_words, stride=8
    )
    anchors = sliding_minima(hashes, window - 8 * n_words + 1)
    # A segment ends when a smaller hash enters the window, its anchor leaves the window, or the text ends.
    is_boundary = change_mask(anchors)
    is_boundary[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
    window_ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_boundary[bounds] = is_boundary[window_ends] = True

    splits = np.flatnonzero(is_boundary[: len(data) + 1])
    text_indices = np.searchsorted(bounds, splits[:-1], side="right") - 1
    in_bounds = splits[:-1] < window_ends[text_indices]
    text_indices = text_indices[in_bounds]
    starts = splits[:-1][in_bounds]
    ends = splits[1:][in_bounds] + window - 1
    digests = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    columns = [
        anchors[starts].view(np.int64),
        np.array(digests, np.uint64).view(np.int64),
        (starts - bounds[text_indices]).astype(np.int32),
        (ends - starts).astype(np.int32),
    ]
    segments = pa.StructArray.from_arrays(
        columns, fields=list(_SEGMENTS_TYPE.value_type)
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))), segments
    )


def _segments_with_repeated_anchors(
    texts: DataFrame, window: int, scratch: ScratchFolder
) -> DataFrame:
    @arrow_udf(from_arrow_type(_SEGMENTS_TYPE))
    def compute_segments(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                split_at_anchors(text_slice, window)
                for _, text_slice in iter_text_slices(batch)
            ]
        )

    segmented = scratch.store(
        "segmented", texts.select("doc", compute_segments("text").alias("segments"))
    )
    anchors = segmented.select(explode("segments.anchor").alias("anchor"))
    repeated_anchors = scratch.store(
        "repeated",
        anchors.groupBy("anchor").count().where("count > 1").select("anchor"),
    )
    occurrences = scratch.store(
        "occurrences",
        segmented.select("doc", inline("segments")).join(
            repeated_anchors, "anchor", "left_semi"
        ),
    )
    scratch.remove("segmented")
    scratch.remove("repeated")
    release_shuffles(texts.sparkSession)
    return occurrences


def _explode_segments(sources: DataFrame) -> DataFrame:
    """Deduplicate by document and explode ``segments`` into one row each, with the segment's bytes in ``piece``."""

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, texts in iter_text_slices(batch["text"]):
                segment_lists = batch["segments"].slice(row_offset, len(texts))
                segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
                locations = map(
                    np.asarray,
                    (
                        pc.list_parent_indices(segment_lists),
                        segments["at"],
                        segments["length"],
                    ),
                )
                substrings = [
                    texts[index][start : start + length]
                    for index, start, length in zip(*locations)
                ]
                yield segments.select([*_SEGMENT_KEY, "hot"]).append_column(
                    "piece", pa.array(substrings, pa.binary())
                )

    deduplicated = sources.dropDuplicates(["doc"]).select("text", "segments")
    return deduplicated.mapInArrow(
        extract_segments, "anchor BIGINT, digest BIGINT, hot BOOLEAN, piece BINARY"
    )


def _find_duplicate_spans(
    segments: DataFrame,
    n_bytes: int,
    window: int,
    sharding: ShardingConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the spans of each segment that are covered by duplicate windows."""
    n_tasks = get_shuffle_partitions(segments.sparkSession)
    n_shards = max(math.ceil(n_bytes / sharding.shard_bytes), n_tasks)
    search = partial(
        _search_shards,
        qualify_path(segments.sparkSession, scratch.path),
        sharding.memory_bytes,
        window,
    )
    return (
        segments.select(
            *_SEGMENT_KEY,
            "piece",
            pmod(xxhash64("anchor"), lit(n_shards)).cast("int").alias("shard"),
        )
        .repartitionById(n_tasks, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(search, "anchor BIGINT, digest BIGINT, start BIGINT, end BIGINT")
    )


def _search_shards(
    uri: str, memory_bytes: int, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_batches_by_shard() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = [
                *np.flatnonzero(change_mask(batch["shard"].to_numpy())),
                len(batch),
            ]
            yield from (batch[start:end] for start, end in itertools.pairwise(bounds))

    for _, shard in itertools.groupby(
        split_batches_by_shard(), lambda batch: batch["shard"][0].as_py()
    ):
        with Workspace(uri, memory_bytes) as workspace:
            yield from _search_shard(shard, window, workspace)


def _search_shard(
    batches: Iterable[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in one shard.

    The segments are concatenated, each followed by a separator. Sorting the suffixes makes equal windows adjacent.
    """
    block_metadata = []

    def iter_symbol_blocks() -> Iterator[np.ndarray]:
        for batch in batches:
            for row_offset, texts in iter_text_slices(batch["piece"]):
                bounds = lengths_to_offsets([len(text) + 1 for text in texts])
                block_metadata.append(
                    (
                        batch.select(_SEGMENT_KEY).take(
                            row_offset + np.arange(len(texts))
                        ),
                        bounds,
                    )
                )
                block = np.frombuffer(b" ".join([*texts, b""]), np.uint8).astype(
                    np.uint16
                )
                block[bounds[1:] - 1] = _SEPARATOR
                yield block

    length, suffixes = sorted_suffixes(
        iter_symbol_blocks(), _SEPARATOR + 1, window, workspace
    )
    is_duplicate = workspace.zeros(length, bool)
    previous_position = 0
    for positions, common_prefix_lengths in suffixes:
        matches = np.flatnonzero(common_prefix_lengths >= window)
        is_duplicate[positions[matches]] = is_duplicate[
            np.append(previous_position, positions)[matches]
        ] = True
        previous_position = positions[-1]

    for segment_keys, bounds in block_metadata:
        block_mask = is_duplicate[: bounds[-1]]
        is_duplicate = is_duplicate[bounds[-1] :]
        within_segment = np.arange(bounds[-1]) + window < np.repeat(
            bounds[1:], np.diff(bounds)
        )
        starts, ends = find_true_runs(block_mask & within_segment)
        segment_indices = np.searchsorted(bounds, starts, side="right") - 1
        spans = segment_keys.take(segment_indices).append_column(
            "start", pa.array(starts - bounds[segment_indices])
        )
        yield spans.append_column(
            "end", pa.array(ends - bounds[segment_indices] + window - 1)
        )


def _find_hot_anchor_duplicates(
    segments: DataFrame, window: int, scratch: ScratchFolder
) -> DataFrame:
    """Find duplicate windows by hash for hot anchors, such as one at the edge of a passage reused in many contexts."""
    windows = (
        scratch.store("hot", segments)
        .withColumn("start", explode(sequence(lit(0), F.length("piece") - window)))
        .select(
            *_SEGMENT_KEY,
            "start",
            xxhash64(substring("piece", col("start") + 1, window)).alias("window"),
        )
    )
    duplicate_hashes = scratch.store(
        "hot-repeats", windows.groupBy("anchor", "window").count().where("count > 1")
    )
    duplicate_windows = windows.join(
        duplicate_hashes, ["anchor", "window"], "left_semi"
    )
    return duplicate_windows.selectExpr(
        *_SEGMENT_KEY, "start", f"start + {window} AS end"
    )


def _trim_spans(text: Column, spans: Column) -> Column:
    """Merge ``spans`` and remove them from ``text``. If ``spans`` is null, ``removed`` is empty and ``kept`` is null."""

    def trim_text(row_text: pa.BinaryScalar, row_spans: pa.ListScalar) -> tuple:
        if not row_spans.is_valid:
            return [], None
        starts, ends = (
            np.sort(offsets.to_numpy()) for offsets in row_spans.values.flatten()
        )
        gaps = starts[1:] > ends[:-1]
        removed = list(
            zip(
                starts[np.append(True, gaps)].tolist(),
                ends[np.append(gaps, True)].tolist(),
            )
        )
        return removed, remove_spans(row_text.as_py(), removed)

    @arrow_udf(from_arrow_type(_TRIM_RESULT_TYPE))
    def trim_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(list(map(trim_text, texts, span_lists)), _TRIM_RESULT_TYPE)

    return trim_batch(text, spans)
