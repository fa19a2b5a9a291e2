"""Find the lowest-risk time of day to fly each route."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from skytally.functions import risk
from skytally.functions.flight import all_not_null
from skytally.operators.marts import ROUTE_CARRIER_STATS
from skytally.settings import (
    DEFAULT_WEIGHTS,
    DEFAULT_YEARS,
    MIN_ROUTE_CARRIER_FLIGHTS,
    RiskWeights,
    YearRange,
)
from skytally.sources.schemas import ROUTE_KEY

ROUTE_DAY_PARTS = replace(
    ROUTE_CARRIER_STATS, name="route_day_parts", keys=(*ROUTE_KEY, "day_part", "year")
)


def safest_day_parts(
    route_day_parts: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    min_flights: int = MIN_ROUTE_CARRIER_FLIGHTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return each route's lowest-risk day part and its risk reduction compared with the highest-risk one.

    Candidates need at least ``min_flights`` flights and a non-null risk score. Reads the ``ROUTE_DAY_PARTS`` mart.
    """
    safest = min_by(
        struct("day_part", "n_flights", "risk_score"),
        risk.risk_sort_key("risk_score", "day_part"),
    )
    return (
        ROUTE_DAY_PARTS.merge_years(route_day_parts, [*ROUTE_KEY, "day_part"], years)
        .withColumn("risk_score", risk.risk_score(weights))
        .filter((col("n_flights") >= min_flights) & all_not_null("risk_score"))
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("n_candidates"),
            safest.alias("safest"),
            F.max("risk_score").alias("worst_risk"),
        )
        .selectExpr(
            *ROUTE_KEY,
            "n_candidates",
            "safest.*",
            "worst_risk - safest.risk_score AS risk_saved",
        )
    )
