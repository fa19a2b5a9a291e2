"""Flight cancellation rates, causes and disruption streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number, try_divide, unix_date

from skytally.functions import labels
from skytally.functions.flight import all_not_null, is_cancelled
from skytally.functions.numeric import percentage
from skytally.operators.marts import CANCELLATION_CAUSES, CANCELLATIONS_TIME
from skytally.settings import DEFAULT_YEARS, YearRange

DISRUPTION_THRESHOLD_PERCENT = 20


def _rate_columns() -> list[Column | str]:
    return [
        "n_flights",
        "n_cancelled",
        percentage("n_cancelled", "n_flights").alias("pct_cancelled"),
    ]


def by_month(
    cancellations_time: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the cancellation rate for each calendar month with flights, aggregated across ``years``."""
    return (
        CANCELLATIONS_TIME.merge_years(cancellations_time, ["month"], years)
        .select(
            "month",
            labels.lookup_label("month", labels.MONTH_NAMES).alias("month_name"),
            *_rate_columns(),
        )
        .orderBy("month")
    )


def by_weekday(
    cancellations_time: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return the cancellation rate for all seven weekdays, Monday first. The rate is null for days without flights."""
    days = cancellations_time.sparkSession.range(1, 8, numPartitions=1).selectExpr(
        "int(id) AS day_of_week"
    )
    return (
        days.join(
            CANCELLATIONS_TIME.merge_years(cancellations_time, ["day_of_week"], years),
            "day_of_week",
            "left",
        )
        .fillna(0)
        .select(
            "day_of_week",
            labels.lookup_label("day_of_week", labels.DAY_NAMES).alias("day_name"),
            ((col("day_of_week") + 5) % 7 + 1).alias("display_order"),
            *_rate_columns(),
        )
        .orderBy("display_order")
    )


def cause_shares(
    cancellation_causes: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Return each code's count and share of all coded cancellations. ``cause`` is null for unknown codes."""
    counts_by_code = CANCELLATION_CAUSES.merge_years(
        cancellation_causes, ["cancellation_code"], years
    )
    # Codes can be free text with unbounded cardinality, so use a scalar subquery instead of an unpartitioned window.
    total = counts_by_code.agg(F.sum("n_cancelled")).scalar()
    return counts_by_code.select(
        "cancellation_code",
        labels.lookup_label("cancellation_code", labels.CANCELLATION_CAUSES).alias(
            "cause"
        ),
        "n_cancelled",
        try_divide("n_cancelled", total).alias("cause_share"),
    )


def disruption_streaks(
    flights: DataFrame, threshold_percent: int = DISRUPTION_THRESHOLD_PERCENT
) -> DataFrame:
    """Find streaks of consecutive days on which at least ``threshold_percent`` of an airport's departures were cancelled.

    Flights are aggregated by day first, so the window holds at most one row per calendar day.
    """
    is_weather = is_cancelled() & (col("cancellation_code") == labels.WEATHER_CODE)
    counts = {
        "n_flights": F.count("*"),
        "n_cancelled": count_if(is_cancelled()),
        "n_weather": count_if(is_weather),
    }
    # Gaps and islands: the date minus the row number is constant within a streak, so it serves as the streak ID.
    streak_id = unix_date("fl_date") - row_number().over(
        Window.partitionBy("origin").orderBy("fl_date")
    )
    return (
        flights.filter(all_not_null("origin", "fl_date"))
        .groupBy("origin", "fl_date")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .filter(col("n_cancelled") * 100 >= col("n_flights") * threshold_percent)
        .withColumn("spell", streak_id)
        .groupBy("origin", "spell")
        .agg(
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
            F.count("*").cast("int").alias("n_days"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .drop("spell")
    )
