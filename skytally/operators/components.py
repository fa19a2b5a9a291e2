"""Connected components of the daily flight network."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, greatest, least

from skytally.functions.flight import all_not_null
from skytally.sources.schemas import ROUTE_KEY
from skytally.sources.scratch import ScratchFolder


def daily_components(flights: DataFrame) -> DataFrame:
    """Return the component label (its smallest airport code) and size for each day and scheduled airport.

    Each non-cancelled flight is an undirected edge. Flights are aggregated to one row per day and airport
    pair, followed by min-label propagation: in each iteration an airport takes the smallest label among its
    neighbors and the airport its own label points to (pointer jumping, which shortcuts long chains).
    A day with no label changes has converged and is excluded from later iterations.
    """
    scratch = ScratchFolder(flights.sparkSession, "components")
    pairs = scratch.store(
        "links",
        flights.filter(all_not_null("fl_date", *ROUTE_KEY))
        .groupBy(
            "fl_date",
            least(*ROUTE_KEY).alias("one_end"),
            greatest(*ROUTE_KEY).alias("other_end"),
        )
        .agg(bool_or(~col("cancelled").eqNullSafe(1)).alias("flown")),
    )
    edges = pairs.selectExpr(
        "fl_date",
        "stack(2, one_end, other_end, other_end, one_end) AS (airport, seen)",
        "flown",
    )
    neighbors = edges.filter("flown").drop("flown")
    labels = edges.groupBy("fl_date", "airport").agg(
        expr("min(least(airport, IF(flown, seen, NULL))) AS component")
    )
    converged = labels.limit(0)
    for iteration in itertools.count():
        candidates = neighbors.union(labels).join(
            labels.toDF("fl_date", "seen", "offered"), ["fl_date", "seen"]
        )
        min_labels = candidates.groupBy("fl_date", "airport").agg(
            F.min("offered").alias("best")
        )
        day_changed = bool_or(col("best") < col("component")).over(
            Window.partitionBy("fl_date")
        )
        joined = labels.join(min_labels, ["fl_date", "airport"]).withColumn(
            "day_changed", day_changed
        )
        updated = scratch.store(
            f"labels-{iteration}",
            joined.drop("component").withColumnRenamed("best", "component"),
        )
        converged = converged.union(
            updated.filter("NOT day_changed").drop("day_changed")
        )
        labels = updated.filter("day_changed").drop("day_changed")
        if labels.isEmpty():
            return converged.withColumn(
                "component_size",
                count("*").over(Window.partitionBy("fl_date", "component")),
            )
