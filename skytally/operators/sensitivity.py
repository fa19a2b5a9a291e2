"""Sensitivity of recommendations to the user-selected risk weights."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from skytally.functions import risk
from skytally.functions.flight import all_not_null
from skytally.functions.numeric import COMPARISON_DECIMALS
from skytally.session import get_core_parallelism
from skytally.settings import RiskWeights
from skytally.sources.schemas import ROUTE_KEY

# Users set each weight between 0 and these limits, in steps of 0.1.
WEIGHT_LIMITS = RiskWeights(delay=2.0, cancel=4.0, average=2.0)
STEPS_PER_UNIT = 10


def compute_weight_sensitivity(
    route_candidates: DataFrame,
    limits: RiskWeights = WEIGHT_LIMITS,
    steps_per_unit: int = STEPS_PER_UNIT,
) -> DataFrame:
    """For each candidate with a risk score, count the weight combinations that make it its route's safest.

    Routes are distributed across tasks, which evaluate the weight grid as NumPy arrays. Exploding the
    grid into rows would multiply the row count by the grid size.
    """
    weight_axes = [
        np.arange(round(limit * steps_per_unit) + 1) / steps_per_unit
        for limit in limits
    ]
    grid_size = math.prod(map(len, weight_axes))

    def count_wins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w_delay, w_cancel, w_average = np.ix_(*weight_axes)

        def count_route_wins(candidates: list[dict]) -> np.ndarray:
            if len(candidates) == 1:
                return np.array([grid_size])
            min_risks = np.full(grid_size, np.inf)
            best_indices = np.zeros(grid_size, int)
            for index, candidate in enumerate(candidates):
                risks = (
                    w_delay * candidate["p_delayed"]
                    + w_cancel * candidate["p_cancelled"]
                    + w_average * candidate["lateness"]
                )
                risks = risks.ravel().round(COMPARISON_DECIMALS)
                # Candidates are sorted by carrier code, so ties resolve to the first code.
                best_indices[risks < min_risks] = index
                np.minimum(min_risks, risks, out=min_risks)
            return np.bincount(best_indices, minlength=len(candidates))

        for batch in batches:
            win_counts = [
                count_route_wins(candidates)
                for candidates in batch["rivals"].to_pylist()
            ]
            yield batch.append_column(
                "wins", pa.array(win_counts, pa.list_(pa.int64()))
            )

    candidate_struct = struct(
        "op_carrier",
        "p_delayed",
        "p_cancelled",
        risk.lateness(col("avg_arr_delay")).alias("lateness"),
    )
    routes = (
        route_candidates.filter(all_not_null("risk_score"))
        .repartition(get_core_parallelism(route_candidates.sparkSession), *ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(sort_array(collect_list(candidate_struct)).alias("rivals"))
    )
    return (
        routes.mapInArrow(count_wins, f"{routes.schema.toDDL()}, wins ARRAY<BIGINT>")
        .selectExpr(
            *ROUTE_KEY,
            "inline(arrays_zip(rivals.op_carrier, wins)) AS (op_carrier, n_wins)",
        )
        .withColumn("win_share", col("n_wins") / grid_size)
    )
