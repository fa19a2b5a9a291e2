"""Display labels for coded values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, create_map, lit, try_element_at

# Cancellation cause labels, keyed by cancellation code.
CANCELLATION_CAUSES = {
    "A": "Carrier",
    "B": "Weather",
    "C": "NAS (air traffic control)",
    "D": "Security",
}
WEATHER_CODE = "B"

# Delay cause labels, keyed by the column containing the delay minutes.
DELAY_CAUSES = {
    "carrier_delay": "Carrier",
    "weather_delay": "Weather",
    "nas_delay": "NAS (air traffic control)",
    "security_delay": "Security",
    "late_aircraft_delay": "Late aircraft",
}

# English abbreviations, keyed by the values of Spark's month() and dayofweek().
MONTH_NAMES = dict(
    enumerate(
        [
            "Jan",
            "Feb",
            "Mar",
            "Apr",
            "May",
            "Jun",
            "Jul",
            "Aug",
            "Sep",
            "Oct",
            "Nov",
            "Dec",
        ],
        1,
    )
)
DAY_NAMES = dict(enumerate(["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"], 1))

UNKNOWN_CARRIER_LABEL = "other carrier"


def lookup_label(column: str, labels: Mapping) -> Column:
    """Map the column's values to labels, returning null for unmapped values."""
    label_map = create_map(*(lit(item) for pair in labels.items() for item in pair))
    return try_element_at(label_map, column)


def route_label() -> Column:
    return concat("origin", lit(" -> "), "dest")


def with_carrier_label(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add a ``carrier`` column combining the carrier code with its name from the ``carriers`` lookup table."""
    label = concat(
        "op_carrier", lit(" - "), coalesce("carrier_name", lit(UNKNOWN_CARRIER_LABEL))
    )
    return (
        df.join(carriers, "op_carrier", "left")
        .withColumn("carrier", label)
        .drop("carrier_name")
    )
