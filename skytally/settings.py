"""User-configurable query parameters and their defaults."""

from __future__ import annotations

from typing import NamedTuple


class YearRange(NamedTuple):
    """An inclusive range of years. A reversed range is empty."""

    first: int = 2009
    last: int = 2018

    @property
    def label(self) -> str:
        return f"{self.first}-{self.last}"


class RiskWeights(NamedTuple):
    """Weights of late arrivals, cancellations and mean delay in a carrier's risk score."""

    delay: float = 1.0
    cancel: float = 2.0
    average: float = 0.5


DEFAULT_YEARS = YearRange()
DEFAULT_WEIGHTS = RiskWeights()

# Minimum number of flights in the selected years for a metric to be reported.
MIN_CARRIER_FLIGHTS = 50_000
MIN_AIRPORT_FLIGHTS = 20_000
MIN_ROUTE_CARRIER_FLIGHTS = 50

# Row limits for the top-N rankings.
TOP_AIRPORTS = 15
TOP_ROUTES = 20
