"""Risk score used to rank carriers for recommendations. Lower is better."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, try_divide, when

from skytally.functions.numeric import rounded_sort_key

# A mean delay of this many minutes is equivalent to a delay probability of 1 before weighting.
MINUTES_PER_RISK_UNIT = 30


def p_delayed() -> Column:
    """Return the fraction of delayed flights among those with a non-null arrival delay."""
    return try_divide("n_delayed", "n_with_delay_data")


def p_cancelled() -> Column:
    return try_divide(coalesce("n_cancelled", lit(0.0)), "n_flights")


def lateness(avg_arr_delay: Column) -> Column:
    """Scale the mean arrival delay to risk units, clamping negative values to 0 and preserving nulls."""
    return when(avg_arr_delay < 0, 0.0).otherwise(avg_arr_delay / MINUTES_PER_RISK_UNIT)


def weighted_risk(
    weights: tuple, delay_rate: Column, cancel_rate: Column, avg_arr_delay: Column
) -> Column:
    """Compute the risk score from three weights (numbers or columns) given in ``RiskWeights`` field order."""
    w_delay, w_cancel, w_average = weights
    return (
        delay_rate * w_delay
        + cancel_rate * w_cancel
        + lateness(avg_arr_delay) * w_average
    )


def risk_score(weights: tuple) -> Column:
    """Compute the risk score from the ``route_carrier_stats`` measures. Null if there is no arrival delay data."""
    return weighted_risk(weights, p_delayed(), p_cancelled(), col("avg_arr_delay"))


def risk_sort_key(risk: Column | str, *tie_breakers: Column | str) -> Column:
    """Return a key for sorting or ``min_by`` that orders by ascending risk, nulls last, then by the tie breakers."""
    return struct(
        isnull(risk).alias("unknown"),
        rounded_sort_key(risk).alias("risk"),
        *tie_breakers,
    )
