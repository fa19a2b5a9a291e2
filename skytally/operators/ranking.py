"""Top-N rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def rank_top_n(
    df: DataFrame, rank_column: str, top_n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``top_n`` rows sorted by ``order_by``, with a 1-based rank as the first column.

    Each task keeps its local top rows, so only the final ``top_n`` pass through the unpartitioned window.
    """
    rank = row_number().over(Window.orderBy(*order_by)).alias(rank_column)
    return df.orderBy(*order_by).limit(top_n).select(rank, "*").orderBy(rank_column)
