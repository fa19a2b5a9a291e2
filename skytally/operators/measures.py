"""Measure types for marts.

Each measure is declared once and provides SQL expressions for three steps: aggregating flights into
additive totals (``totals``), computing the final value from those totals (``finished``), and rolling
up yearly values over a year range (``merged``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType

from skytally.sources.schemas import BIGINT, DOUBLE


@dataclass(frozen=True)
class Count:
    """The number of flights, or of non-null values in ``column`` if one is given."""

    name: str
    column: str | None = None
    data_type: DataType = BIGINT

    def totals(self) -> dict[str, str]:
        return {self.finished(): f"count({self.column or '*'})"}

    def finished(self) -> str:
        return f"count_of_{self.column or 'rows'}"

    def merged(self) -> str:
        return f"coalesce(sum({self.name}), 0)"


@dataclass(frozen=True)
class Sum:
    """The sum of ``column``. Null for a year with only nulls, but coalesced to 0 when years are rolled up."""

    name: str
    column: str
    data_type: DataType = DOUBLE

    def totals(self) -> dict[str, str]:
        return {self.finished(): f"sum({self.column})"}

    def finished(self) -> str:
        return f"sum_of_{self.column}"

    def merged(self) -> str:
        return f"coalesce(sum({self.name}), 0)"


@dataclass(frozen=True)
class Mean:
    """The mean of ``column``, weighted by the count measure ``weight`` when years are rolled up.

    A year with only nulls contributes 0 at its full weight, so the rolled-up mean is exact only if
    ``weight`` counts exactly the flights where ``column`` is non-null.
    """

    name: str
    column: str
    weight: str
    data_type: DataType = DOUBLE

    def totals(self) -> dict[str, str]:
        return (
            Sum(self.name, self.column).totals()
            | Count(self.name, self.column).totals()
        )

    def finished(self) -> str:
        return f"try_divide(sum_of_{self.column}, count_of_{self.column})"

    def merged(self) -> str:
        return f"try_divide(sum(coalesce({self.name}, 0) * {self.weight}), sum({self.weight}))"


Measure = Count | Sum | Mean
