"""Joins and running totals over skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from skytally.session import get_shuffle_partitions
from skytally.sources.scratch import materialize


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    spread_by: str,
    how: str = "inner",
    fans_out: bool = False,
) -> DataFrame:
    """Run an inner or left join, salting ``df`` by a hash of ``spread_by`` to distribute hot keys across tasks.

    Each ``lookup_df`` row is replicated only for the salts present for its key, so rare keys add no overhead.
    Spark sizes partitions by join input; set ``fans_out`` to prevent coalescing when the output is much larger.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    salted_keys = [*join_keys, "salt"]
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(n_partitions)))
    salted_lookup_df = (
        salted_df.select(*salted_keys).distinct().join(lookup_df, join_keys)
    )
    if fans_out:
        salted_df, salted_lookup_df = (
            side.repartition(n_partitions, *salted_keys)
            for side in (salted_df, salted_lookup_df)
        )
    return salted_df.join(salted_lookup_df, salted_keys, how).drop("salt")


def with_running_total(
    df: DataFrame, group_keys: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``value_col`` per group. Group keys must be non-null.

    A plain window would put a whole group into one task. Instead, rows are range-partitioned evenly,
    so a large group spans many partitions. Each partition computes a local running total, offset by
    the group's total in the preceding partitions.
    """
    range_keys = [*group_keys, "range_id"]
    # Range boundaries are sampled, so materialize to give both sides of the join the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_keys, order_by).withColumn(
            "range_id", spark_partition_id()
        ),
        "ranges",
    )
    offset_window = Window.partitionBy(*group_keys).orderBy("range_id")
    offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(F.sum(value_col).alias("own"))
        .select(
            *range_keys,
            (F.sum("own").over(offset_window) - col("own")).alias("earlier"),
            F.sum("own").over(Window.partitionBy(*group_keys)).alias("group_total"),
        )
    )
    running_total = col("earlier") + F.sum(value_col).over(
        Window.partitionBy(*range_keys).orderBy(order_by)
    )
    return partitioned_df.join(offsets, range_keys).select(
        *df.columns, running_total.alias("running_total"), "group_total"
    )
