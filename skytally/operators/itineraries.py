"""Multi-leg itineraries built from recommendation candidates. Timetables are ignored."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, greatest, lit, min_by, struct

from skytally.functions import risk
from skytally.functions.flight import all_not_null
from skytally.operators.skew import salted_join
from skytally.sources.schemas import ROUTE_KEY, ROUTE_CARRIER_KEY
from skytally.sources.scratch import ScratchFolder, materialize

_STOP_SEPARATOR = " -> "


def _filter_valid_legs(route_candidates: DataFrame) -> DataFrame:
    is_valid = all_not_null("risk_score") & (col("origin") != col("dest"))
    return route_candidates.filter(is_valid).select(*ROUTE_CARRIER_KEY, "risk_score")


def one_stop_trips(route_candidates: DataFrame) -> DataFrame:
    """For airports without a direct candidate, the safest trip with one stop on a single carrier.

    Legs are one row per route and carrier, whatever the number of flights. The legs into a hub are
    spread by their origin, so a hub's trips are not all built in one task, and each task reduces its
    trips to one per pair of airports before any is shuffled.
    """
    legs = materialize(_filter_valid_legs(route_candidates), "carrier-legs")
    inbound = legs.toDF("origin", "via", "op_carrier", "first_risk")
    outbound = legs.toDF("via", "dest", "op_carrier", "second_risk")
    safest = min_by(
        struct("via", "op_carrier", "total_risk"),
        risk.risk_sort_key("total_risk", "via", "op_carrier"),
    )
    return (
        salted_join(
            inbound, outbound, ["via", "op_carrier"], spread_by="origin", fans_out=True
        )
        .filter(col("origin") != col("dest"))
        .withColumn("total_risk", col("first_risk") + col("second_risk"))
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("n_trips"), safest.alias("safest"))
        .join(legs.select(*ROUTE_KEY), ROUTE_KEY, "left_anti")
        .select(*ROUTE_KEY, "n_trips", "safest.*")
    )


def least_risk_itineraries(route_candidates: DataFrame) -> DataFrame:
    """Return the minimum leg count and the lowest-risk path for each pair of connected airports.

    A leg's cost is the risk of its safest carrier, floored at 0. Ties on total risk are broken by
    fewest legs, then by airport codes.

    Runs Bellman-Ford from all origins at once: each join extends the paths that improved in the previous
    iteration by one leg. The join is salted to spread paths through a hub across tasks.
    """
    scratch = ScratchFolder(route_candidates.sparkSession, "itineraries")
    cost = greatest(F.min("risk_score"), lit(0.0)).alias("cost")
    legs = scratch.store(
        "legs", _filter_valid_legs(route_candidates).groupBy(*ROUTE_KEY).agg(cost)
    )
    outbound = legs.toDF("dest", "stop", "cost")
    paths = legs.selectExpr(
        *ROUTE_KEY,
        "1 AS fewest_legs",
        "cost AS total_risk",
        "true AS improved",
        "array(origin, dest) AS stops",
    )
    for n_legs in itertools.count(2):
        frontier = paths.filter("improved")
        if frontier.isEmpty():
            break
        extended_paths = (
            salted_join(frontier, outbound, ["dest"], spread_by="origin", fans_out=True)
            .filter("NOT array_contains(stops, stop)")
            .selectExpr(
                "origin",
                "stop",
                f"{n_legs}",
                "total_risk + cost",
                "true",
                "array_append(stops, stop)",
            )
        )
        # Ties on risk keep the existing path, since false sorts before true.
        best_path = F.min(struct("total_risk", "improved", "stops"))
        merged_paths = (
            paths.withColumn("improved", lit(False))
            .union(extended_paths)
            .groupBy(*ROUTE_KEY)
            .agg(F.min("fewest_legs").alias("fewest_legs"), best_path.alias("best"))
            .select(*ROUTE_KEY, "fewest_legs", "best.*")
        )
        paths = scratch.store(f"chains-{n_legs}", merged_paths)
        scratch.remove(f"chains-{n_legs - 1}")
    return paths.select(
        *ROUTE_KEY,
        "fewest_legs",
        "total_risk",
        array_join("stops", _STOP_SEPARATOR).alias("itinerary"),
    )
