"""Airline on-time performance analytics on Spark: ingest yearly CSV files, build marts and query them."""

from skytally.settings import RiskWeights, YearRange

__all__ = ["RiskWeights", "YearRange"]
