"""Interactions between flights at an airport: take-off queues and missed connections.

Both metrics are defined over pairs of flights, but neither needs a self-join: flights are counted per minute,
and a distributed running total over those counts gives the number of preceding flights.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, try_divide

from skytally.functions.flight import all_not_null, in_years, scheduled_minute
from skytally.operators.skew import with_running_total
from skytally.settings import DEFAULT_YEARS, YearRange

# Scheduled layovers to evaluate and the time needed to change planes, both in minutes.
LAYOVERS = (30, 45, 60, 90, 120)
TRANSFER_MINUTES = 25


def taxi_out_by_queue_length(
    flights: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Compute mean taxi-out time per airport and queue length (aircraft already taxiing at pushback).

    Pushback is the scheduled time plus the departure delay and may fall on another day. Aircraft that push back
    or take off at that same moment are not counted in the queue. Flights without a positive taxi time are excluded.
    """
    movements = (
        flights.filter(in_years(years) & all_not_null("origin"))
        .withColumn("leaves", scheduled_minute() + col("dep_delay"))
        .filter("leaves + taxi_out > leaves")
        .selectExpr(
            "origin",
            "stack(2, leaves, 1, taxi_out, leaves + taxi_out, -1, NULL) AS (minute, change, taxied)",
        )
        .groupBy("origin", "minute")
        .agg(
            F.sum("change").alias("change"),
            count("taxied").alias("n_leaving"),
            F.sum("taxied").alias("taxied"),
        )
    )
    return (
        with_running_total(movements, ["origin"], "minute", "change")
        .filter("n_leaving > 0")
        .groupBy(
            "origin", (col("running_total") - col("n_leaving")).alias("queue_length")
        )
        .agg(
            F.sum("n_leaving").alias("n_flights"),
            (F.sum("taxied") / F.sum("n_leaving")).alias("avg_taxi_out"),
        )
    )


def missed_connection_risk(
    flights: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    layovers: Iterable[int] = LAYOVERS,
    transfer_minutes: int = TRANSFER_MINUTES,
) -> DataFrame:
    """Estimate the probability of a missed connection per airport, carrier and layover.

    Assumes the carrier's arrival and departure delays at the airport are independent. This ignores
    cancellations and correlated delays, such as a disruption that affects both flights.
    """
    group_keys = ["airport", "op_carrier", "layover"]
    stack_sql = "stack(2, dest, arr_delay, true, origin, dep_delay, false) AS (airport, delay, arrives)"
    # When the connecting flight departs or the passenger reaches its gate, in minutes after its scheduled departure.
    event_minute = expr(
        f"IF(arrives, delay + ({transfer_minutes:d} - layover), delay) AS minute"
    )
    counts_by_minute = (
        flights.filter(in_years(years))
        .selectExpr("op_carrier", stack_sql)
        .filter(all_not_null("airport", "op_carrier", "delay"))
        .groupBy("airport", "op_carrier", "arrives", "delay")
        .agg(count("*").alias("n"))
        .withColumn("layover", explode(lit(sorted(set(layovers))).cast("array<int>")))
        .groupBy(*group_keys, event_minute)
        .agg(
            expr("sum(IF(arrives, n, 0)) AS n_arrivals"),
            expr("sum(IF(arrives, 0, n)) AS n_departures"),
        )
    )
    departed_share = try_divide(
        col("running_total") - col("n_departures"), "group_total"
    )
    return (
        with_running_total(counts_by_minute, group_keys, "minute", "n_departures")
        .groupBy(*group_keys)
        .agg(
            F.sum("n_arrivals").alias("n_arrivals"),
            F.sum("n_departures").alias("n_departures"),
            try_divide(
                F.sum(col("n_arrivals") * departed_share), F.sum("n_arrivals")
            ).alias("p_missed"),
        )
        .filter(all_not_null("p_missed"))
    )
