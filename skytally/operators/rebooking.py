"""Passenger wait times from a cancelled flight to the next departure.

To avoid a self-join, flights are aggregated into a minute-level event timeline, which is scanned in reverse
with a window partitioned by route and day. A busy route can therefore use as many tasks as it has days. If no
departure remains on the same day, the lookup falls back to the first departure on a later day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    floor,
    spark_partition_id,
    struct,
    when,
)

from skytally.functions.flight import (
    MINUTES_PER_DAY,
    all_not_null,
    is_cancelled,
    scheduled_minute,
)
from skytally.operators.skew import salted_join
from skytally.sources.schemas import FLIGHT_KEY, ROUTE_KEY, ROUTE_CARRIER_KEY
from skytally.sources.scratch import materialize

_EVENT_KEY = [*ROUTE_CARRIER_KEY, "minute"]


def compute_cancellation_waits(flights: DataFrame) -> DataFrame:
    """Compute each cancelled row's wait for the route's next departure, on any carrier and on the same carrier.

    Waits are in minutes from the scheduled time, and null if no departure follows. A departure is a
    non-cancelled flight at its scheduled time plus its departure delay. Departures in the same minute as the
    cancelled flight count, and ties for ``next_carrier`` go to the lowest code. Rows without a date, carrier,
    route or valid scheduled time are dropped.
    """
    scheduled = flights.withColumn("minute", scheduled_minute()).filter(
        all_not_null("fl_date", *_EVENT_KEY)
    )
    cancelled = scheduled.filter(is_cancelled()).select(
        *FLIGHT_KEY, "minute", spark_partition_id().alias("split")
    )
    # Salt by partition ID to spread duplicate flights across tasks. Materialize it so it is stable across reads.
    joined = salted_join(
        materialize(cancelled, "cancelled"),
        _compute_wait_times(_build_event_timeline(scheduled)),
        _EVENT_KEY,
        "split",
    )
    return joined.select(
        *FLIGHT_KEY, "wait_minutes", "next_carrier", "own_wait_minutes"
    )


def _build_event_timeline(scheduled: DataFrame) -> DataFrame:
    """Build one event per route, carrier and minute, flagging departures (``departs``) and cancellations (``strands``)."""
    is_cancellation = is_cancelled().eqNullSafe(True)
    return (
        scheduled.filter(is_cancellation | all_not_null("dep_delay"))
        .withColumn(
            "minute",
            col("minute") + when(is_cancellation, 0).otherwise(col("dep_delay")),
        )
        .groupBy(*_EVENT_KEY)
        .agg(
            bool_or(~is_cancellation).alias("departs"),
            bool_or(is_cancellation).alias("strands"),
        )
        .withColumn("day", floor(col("minute") / MINUTES_PER_DAY).cast("double"))
    )


def _compute_wait_times(timeline: DataFrame) -> DataFrame:
    """Compute the wait times for each cancellation event in ``timeline``."""
    departure = when(col("departs"), struct("minute", "op_carrier"))

    def next_same_day_departure(keys: list[str]) -> Column:
        return F.min(departure).over(
            Window.partitionBy(*keys, "day").orderBy(desc("minute"))
        )

    def next_later_day_departure(keys: list[str]) -> Column:
        later_days_window = (
            Window.partitionBy(*keys)
            .orderBy(desc("day"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.min(departure).over(later_days_window)

    later_departures = (
        timeline.groupBy(*ROUTE_CARRIER_KEY, "day")
        .agg(
            expr("min(IF(departs, minute, NULL)) AS minute"),
            bool_or("departs").alias("departs"),
            bool_or("strands").alias("strands"),
        )
        .withColumn("any_later", next_later_day_departure(ROUTE_KEY))
        .withColumn("own_later", next_later_day_departure(ROUTE_CARRIER_KEY))
        .filter("strands")
        .select(*ROUTE_CARRIER_KEY, "day", "any_later", "own_later")
    )
    return (
        timeline.withColumn("any_today", next_same_day_departure(ROUTE_KEY))
        .withColumn("own_today", next_same_day_departure(ROUTE_CARRIER_KEY))
        .filter("strands")
        .join(later_departures, [*ROUTE_CARRIER_KEY, "day"])
        .selectExpr(
            *_EVENT_KEY,
            "coalesce(any_today, any_later).minute - minute AS wait_minutes",
            "coalesce(any_today, any_later).op_carrier AS next_carrier",
            "coalesce(own_today, own_later).minute - minute AS own_wait_minutes",
        )
    )
