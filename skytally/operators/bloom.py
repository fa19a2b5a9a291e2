"""Bloom filter for pruning rows before a shuffle join when the other side is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    struct,
)

# Each cell is 64 bits. The largest filter takes 32 MB and has a false positive rate of about 10% at 50 million keys.
MIN_CELLS, MAX_CELLS = 1 << 10, 1 << 22
_KEYS_PER_CELL = 4


def bloom_filter_predicate(build_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches every row whose ``keys`` occur in ``build_df``, plus a few false positives.

    Each key sets three bits in one cell. Once the filter reaches its maximum size, only the false positive rate grows.
    """
    n_cells = min(max(build_df.count() // _KEYS_PER_CELL, MIN_CELLS), MAX_CELLS)
    key_hash = f"xxhash64({', '.join(keys)})"
    cell_index = expr(f"int(shiftrightunsigned({key_hash}, 18) % {n_cells})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    cells = (
        build_df.select(cell_index.alias("cell"), bitmask.alias("bits"))
        .union(build_df.sparkSession.range(n_cells).select("id", lit(0)))
        .groupBy("cell")
        .agg(bit_or("bits").alias("bits"))
        .agg(sort_array(collect_list(struct("cell", "bits")))["bits"])
    )
    return get(cells.scalar(), cell_index).bitwiseAND(bitmask) == bitmask
