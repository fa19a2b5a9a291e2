"""Utilities for document spans, each defined by a ``start`` and an exclusive ``end`` offset."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

ARROW_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

_BLOCK_CHARACTERS = 512


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove ``spans`` from ``text``. The spans must be sorted and non-overlapping."""
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def merge_spans(spans: Column | str) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order.

    Starts and ends are sorted independently. A merged span ends wherever the next start exceeds the current end.
    """

    def merge(bounds: Column) -> Column:
        run_starts = F.filter(
            bounds.starts, lambda start, i: (i == 0) | (start > get(bounds.ends, i - 1))
        )
        run_ends = F.filter(
            bounds.ends,
            lambda end, i: coalesce(end < get(bounds.starts, i + 1), lit(True)),
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    starts, ends = (sort_array(_to_column(spans)[field]) for field in ("start", "end"))
    return let(struct(starts.alias("starts"), ends.alias("ends")), merge)


def total_length(spans: Column | str) -> Column:
    """Return the sum of the span lengths."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def split_around_spans(text: Column, spans: Column | str) -> Column:
    """Return the substrings of ``text`` before, between and after sorted, non-overlapping ``spans``.

    Indexing into a UTF-8 string requires a scan from the start, so the text is first split into short blocks.
    """
    starts = array_prepend(_to_column(spans)["end"], lit(0).cast("long"))
    ends = array_append(_to_column(spans)["start"], length(text).cast("long"))

    def slice_text(blocks: Column, start: Column, end: Column) -> Column:
        block_indices = sequence(
            *((offset / _BLOCK_CHARACTERS).cast("int") for offset in (start, end))
        )
        enclosing_text = array_join(
            transform(block_indices, lambda index: get(blocks, index)), ""
        )
        return substring(enclosing_text, start % _BLOCK_CHARACTERS + 1, end - start)

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}+"), 0)
    return let(
        text_blocks,
        lambda blocks: zip_with(
            starts, ends, lambda start, end: slice_text(blocks, start, end)
        ),
    )


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
