"""Decompose arrival delay into carrier, origin and destination effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.flight import all_not_null
from skytally.models.ridge import fit_ridge
from skytally.operators.marts import ROUTE_CARRIER_STATS
from skytally.sources.scratch import materialize

FACTORS = ["op_carrier", "origin", "dest"]
L2_PENALTY = 50.0


def delay_effects(stats: DataFrame, penalty: float = L2_PENALTY) -> DataFrame:
    """Estimate the effect in minutes of each carrier, origin and destination over all years of ``route_carrier_stats``.

    Ridge regression models a flight's delay as an unpenalised intercept plus its three effects, minimising
    the squared errors plus ``penalty`` times the squared effects. Fitting the mean per route and carrier,
    weighted by arrival count, gives the same solution as fitting individual flights.
    """
    merged = ROUTE_CARRIER_STATS.merge_years(stats, FACTORS, None).filter(
        all_not_null("avg_arr_delay")
    )
    cells = materialize(
        merged.selectExpr(
            *FACTORS, "avg_arr_delay AS label", "n_with_delay_data AS weight"
        ),
        "cells",
    )
    by_code = cells.unpivot("weight", FACTORS, "factor", "code").groupBy(
        "factor", "code"
    )
    flight_counts = by_code.agg(F.sum("weight").alias("n_flights"))
    effects = fit_ridge(cells, FACTORS, penalty)
    return flight_counts.join(effects, ["factor", "code"]).withColumnRenamed(
        "effect", "effect_minutes"
    )
