"""Passage-level deduplication using content-defined chunking.

A rolling gear hash places a chunk boundary wherever its top bits are zero (Xia et al., 2016).
The hash depends only on the last 16 bytes, so a passage gets the same boundaries regardless of its position,
and an insertion affects only nearby chunks. Chunks are then deduplicated by digest.

To find the first document containing each chunk, only digests are shuffled, after map-side aggregation.
The texts are shuffled once, to join each document with the digests of the chunks to remove from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_type

from skytally.llm.arrays import (
    distinct,
    to_list_array,
    mix64,
    lengths_to_offsets,
    find_true_runs,
    span_hashes,
    iter_text_slices,
)
from skytally.llm.documents import (
    document_key,
    pack_rows,
    seniority,
    unpack_rows,
    utf8_bytes,
)
from skytally.llm.spans import ARROW_SPANS, remove_spans
from skytally.llm.storage import release_shuffles
from skytally.sources.scratch import ScratchFolder

_GEAR_BITS = 16
GEARS = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

_TRIM_RESULT_TYPE = pa.struct(
    {"n_chunks": pa.int64(), "removed": ARROW_SPANS, "rest": pa.binary()}
)


@dataclass(frozen=True)
class Chunker:
    """Splits text at UTF-8 character boundaries into chunks averaging ``min_bytes + 2 ** mask_bits`` bytes.

    The defaults produce about 10 chunks for a 50-word passage.
    """

    min_bytes: int = 16
    mask_bits: int = 4
    max_bytes: int = 256

    def __post_init__(self):
        if not (
            _GEAR_BITS <= self.min_bytes <= self.max_bytes - 4
            and 1 <= self.mask_bits <= _GEAR_BITS
        ):
            raise ValueError(
                f"need {_GEAR_BITS} <= min_bytes <= max_bytes - 4 and 1 <= mask_bits <= {_GEAR_BITS}"
            )

    def chunks(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the chunk offsets (including the final end offset) and 64-bit chunk digests for each text."""
        data = b"".join(texts)
        char_boundaries, cut_points = self._cut_points(data)
        text_offsets = lengths_to_offsets([len(text) for text in texts]).tolist()
        chunk_boundaries, first_chunk_indices = [0], [0]
        for position, end in zip(text_offsets, text_offsets[1:]):
            while position < end:
                min_end = position + self.min_bytes
                max_end = position + self.max_bytes
                position = cut_points.find(
                    1, min_end, max_end if max_end < end else end
                )
                if position < 0:
                    position = (
                        end
                        if end <= max_end
                        else max(char_boundaries.rfind(1, min_end, max_end), min_end)
                    )
                chunk_boundaries.append(position)
            first_chunk_indices.append(len(chunk_boundaries) - 1)
        offsets = np.array(chunk_boundaries)
        digests = span_hashes(data, offsets[:-1], np.diff(offsets)).view(np.int64)
        for start_idx, end_idx in zip(first_chunk_indices, first_chunk_indices[1:]):
            yield offsets[start_idx : end_idx + 1] - offsets[start_idx], digests[
                start_idx:end_idx
            ]

    def _cut_points(self, data: bytes) -> tuple[bytes, bytes]:
        """Return two per-byte masks: UTF-8 character boundaries, and those that are also gear hash cut points."""
        byte_values = np.frombuffer(data, np.uint8)
        # Vectorize the rolling ``hash = (hash << 1) + gear`` over all positions, doubling the window at each step.
        rolling_hashes = GEARS.take(byte_values)
        for shift in (1, 2, 4, 8):
            rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
        char_boundaries = (byte_values & 0xC0) != 0x80
        cut_points = char_boundaries.copy()
        cut_points[1:] &= rolling_hashes[:-1] >> (_GEAR_BITS - self.mask_bits) == 0
        return char_boundaries.tobytes(), cut_points.tobytes()


def remove_repeated_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), min_run_bytes: int = 150
) -> DataFrame:
    """Remove duplicate passages from the ``text`` column of ``docs``, keeping the first occurrence.

    A chunk is a duplicate if it also occurs in a document with a smaller id, or earlier in the same text.
    Only runs of duplicate chunks of at least ``min_run_bytes`` are removed, which preserves common phrases.

    Adds ``n_bytes`` and ``n_chunks`` for the input text and the ``removed`` spans (UTF-8 byte offsets, end
    exclusive), overwriting any columns with those names. All rows are kept. Null and empty texts are unchanged.
    Null ids sort last, and rows with the same id are not deduplicated against each other.
    """
    scratch = ScratchFolder(docs.sparkSession, "chunks")
    chunked = scratch.store(
        "chunked",
        docs.select(document_key(), _distinct_chunk_digests(chunker).alias("digests")),
    )
    doc_digests = chunked.select("doc", explode("digests").alias("digest"))
    shared_digests = scratch.store(
        "shared",
        doc_digests.groupBy("digest")
        .agg(F.min(seniority()).alias("first_holder"), count("*").alias("n_holders"))
        .where("n_holders > 1"),
    )
    release_shuffles(docs.sparkSession)
    duplicates = scratch.store(
        "lost",
        doc_digests.join(shared_digests, "digest")
        .where(seniority() > col("first_holder"))
        .groupBy("doc")
        .agg(collect_set("digest").alias("lost")),
    )
    scratch.remove("chunked")
    scratch.remove("shared")
    release_shuffles(docs.sparkSession)

    trimmed = (
        pack_rows(docs)
        .join(duplicates, "doc", "left")
        .select("row", _trim_duplicate_chunks(chunker, min_run_bytes).alias("trimmed"))
    )
    return unpack_rows(
        trimmed,
        text=coalesce(col("trimmed.rest").cast("string"), "row.text"),
        n_bytes=coalesce(octet_length("row.text"), lit(0)).cast("long"),
        n_chunks=col("trimmed.n_chunks"),
        removed=col("trimmed.removed"),
    )


def _distinct_chunk_digests(chunker: Chunker) -> Column:
    @arrow_udf("ARRAY<BIGINT>")
    def chunk_digests(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [
                distinct(digests)
                for _, batch in iter_text_slices(texts)
                for _, digests in chunker.chunks(batch)
            ]
        )

    return chunk_digests(utf8_bytes())


def _trim_duplicate_chunks(chunker: Chunker, min_run_bytes: int) -> Column:
    """Remove runs of duplicate chunks from ``row.text``. The ``rest`` field is null if nothing was removed."""

    def trim_text(
        text: bytes,
        offsets: np.ndarray,
        digests: np.ndarray,
        duplicate_digests: pa.ListScalar,
    ) -> tuple:
        is_duplicate = np.ones(len(digests), bool)
        is_duplicate[np.unique(digests, return_index=True)[1]] = False
        if duplicate_digests.is_valid:
            is_duplicate |= np.isin(digests, duplicate_digests.values.to_numpy())
        starts, ends = (
            offsets[edges].tolist() for edges in find_true_runs(is_duplicate)
        )
        removed_spans = [
            (start, end)
            for start, end in zip(starts, ends)
            if end - start >= min_run_bytes
        ]
        return (
            len(digests),
            removed_spans,
            remove_spans(text, removed_spans) if removed_spans else None,
        )

    @arrow_udf(from_arrow_type(_TRIM_RESULT_TYPE))
    def trim_duplicates(texts: pa.Array, duplicate_digests: pa.Array) -> pa.Array:
        rows = [
            trim_text(batch[i], offsets, digests, duplicate_digests[start_row + i])
            for start_row, batch in iter_text_slices(texts)
            for i, (offsets, digests) in enumerate(chunker.chunks(batch))
        ]
        return pa.array(rows, _TRIM_RESULT_TYPE)

    return trim_duplicates(utf8_bytes("row.text"), "lost")
