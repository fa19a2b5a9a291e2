"""Punctuality metrics with subtotals for drill-down analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, grouping, try_divide, when

from skytally.functions.flight import delayed
from skytally.functions.numeric import percentage, sum_or_zero


def punctuality_subtotals(
    flights: DataFrame, keys: Sequence[str] = ("year", "op_carrier", "origin")
) -> DataFrame:
    """Compute punctuality metrics for every subset of ``keys``.

    ``grouped_by`` identifies the grouping set, distinguishing subtotal nulls from nulls in the data. A cube
    replicates each input row once per grouping set, so flights are pre-aggregated at the finest grain.
    """
    base_totals = flights.groupBy(*keys).agg(
        count("*").alias("n_flights"),
        count("arr_delay").alias("n_with_delay_data"),
        F.sum("arr_delay").alias("delay_minutes"),
        F.sum(delayed()).alias("n_delayed"),
        F.sum("cancelled").alias("n_cancelled"),
    )
    grouping_label = concat_ws(",", *(when(grouping(key) == 0, key) for key in keys))
    return (
        base_totals.cube(*keys)
        .agg(
            when(grouping_label == "", "total")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            F.sum("n_flights").alias("n_flights"),
            try_divide(F.sum("delay_minutes"), F.sum("n_with_delay_data")).alias(
                "avg_arr_delay"
            ),
            percentage(F.sum("n_delayed"), F.sum("n_with_delay_data")).alias(
                "pct_delayed"
            ),
            sum_or_zero("n_cancelled").alias("n_cancelled"),
        )
        .select(
            "grouped_by",
            *keys,
            "n_flights",
            "avg_arr_delay",
            "pct_delayed",
            "n_cancelled",
        )
    )
