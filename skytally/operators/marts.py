"""The eight yearly aggregates (marts) that serve all interactive queries.

Mart size scales with the number of carriers, airports and years rather than flights. Every measure is
built from sums and counts, so Spark partially aggregates within each task before the shuffle and hot
keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import dayofweek, expr, month
from pyspark.sql.types import StructType

from skytally.functions import flight
from skytally.functions.labels import DELAY_CAUSES, lookup_label
from skytally.operators.measures import Count, Mean, Measure, Sum
from skytally.settings import YearRange
from skytally.sources.schemas import BIGINT, FLIGHT_COLUMNS, INT, STRING, build_schema

_DERIVED_COLUMNS = {
    "delayed": flight.delayed,
    "is_cancelled": flight.is_cancelled,
    "haul": flight.haul,
    "distance_bucket": lambda: lookup_label("haul", flight.HAUL_LABELS),
    "day_quarter": flight.day_quarter,
    "day_part": lambda: lookup_label("day_quarter", flight.DAY_PARTS),
    "month": lambda: month("fl_date"),
    "day_of_week": lambda: dayofweek("fl_date"),
}
# Each of these keys derives from a column that is cheaper to group by, and is computed once per group.
_PRE_AGGREGATION_KEYS = {
    "distance_bucket": "haul",
    "day_part": "day_quarter",
    "month": "fl_date",
    "day_of_week": "fl_date",
}
_KEY_TYPES = {
    **FLIGHT_COLUMNS,
    "month": INT,
    "day_of_week": INT,
    "distance_bucket": STRING,
    "day_part": STRING,
}


@dataclass(frozen=True)
class Mart:
    """Flight measures grouped by ``keys``, optionally filtered on the boolean column ``only``.

    Null keys form their own group, and codes are used as reported, without normalization.
    """

    name: str
    keys: tuple[str, ...]
    measures: tuple[Measure, ...]
    only: str | None = None

    @property
    def schema(self) -> StructType:
        return build_schema(
            {key: _KEY_TYPES[key] for key in self.keys}
            | {m.name: m.data_type for m in self.measures}
        )

    @property
    def row_count(self) -> str:
        """The name of the measure that counts the flights aggregated into each row."""
        return next(measure.name for measure in self.measures if measure.column is None)

    def of(self, flights: DataFrame) -> DataFrame:
        """Compute this mart on its own from a batch or streaming DataFrame."""
        # Skip pre-aggregation for streams, which allow only one aggregation.
        if (
            _pre_aggregation_keys(self.keys) != list(self.keys)
            and not flights.isStreaming
        ):
            return self.of_shared_totals(pre_aggregate(flights, [self]))
        df = _with_derived_columns(
            self._own_rows(_with_input_columns(flights, [self])), self.keys
        )
        return self._finish(df.groupBy(*self.keys).agg(*_aggregates([self])))

    def of_shared_totals(self, totals: DataFrame) -> DataFrame:
        """Roll up this mart from the output of a :func:`pre_aggregate` call that included it."""
        sums = [expr(f"sum({name}) AS {name}") for name in _totals([self])]
        return self._finish(self._own_rows(totals).groupBy(*self.keys).agg(*sums))

    def merge_years(
        self, yearly_stats: DataFrame, keys: Sequence[str], years: YearRange | None
    ) -> DataFrame:
        """Roll up the mart's rows in ``years`` by ``keys``, dropping rows with a null key.

        Counts and sums are added, and means are weighted. Pass ``None`` to include all years.
        """
        if unknown_keys := set(keys) - set(self.keys):
            raise ValueError(f"{self.name} is not grouped by {sorted(unknown_keys)}")
        filtered_stats = yearly_stats.filter(
            flight.in_years(years) & flight.all_not_null(*keys)
        )
        return filtered_stats.groupBy(*keys).agg(*self.merged_measures())

    def merged_measures(self) -> list[Column]:
        """Return the aggregate expressions that roll up any set of this mart's rows."""
        return [
            expr(f"{measure.merged()} AS {measure.name}") for measure in self.measures
        ]

    def with_exact_means(self) -> Mart:
        """Return a copy that adds ``exact_<column>`` for each mean, which rolls up to the true flight-level mean."""
        exact_measures = []
        for mean in (measure for measure in self.measures if isinstance(measure, Mean)):
            weight = Count(f"n_with_{mean.column}", mean.column)
            exact_measures += [
                weight,
                Mean(f"exact_{mean.column}", mean.column, weight.name),
            ]
        return replace(
            self, name=f"{self.name}_exact", measures=(*self.measures, *exact_measures)
        )

    def _own_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self.only) if self.only else df

    def _finish(self, totals: DataFrame) -> DataFrame:
        return totals.selectExpr(
            *self.keys, *(f"{m.finished()} AS {m.name}" for m in self.measures)
        )


def pre_aggregate(flights: DataFrame, marts: Sequence[Mart]) -> DataFrame:
    """Aggregate flights once, at a grain from which all ``marts`` can be rolled up."""
    keys = [key for mart in marts for key in (*mart.keys, mart.only) if key]
    totals = (
        _with_input_columns(flights, marts)
        .groupBy(*_pre_aggregation_keys(keys))
        .agg(*_aggregates(marts))
    )
    return _with_derived_columns(totals, _PRE_AGGREGATION_KEYS.keys() & keys)


def _totals(marts: Sequence[Mart]) -> dict[str, str]:
    return {
        name: total
        for mart in marts
        for measure in mart.measures
        for name, total in measure.totals().items()
    }


def _aggregates(marts: Sequence[Mart]) -> list[Column]:
    return [expr(f"{total} AS {name}") for name, total in _totals(marts).items()]


def _pre_aggregation_keys(keys: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(_PRE_AGGREGATION_KEYS.get(key, key) for key in keys))


def _with_input_columns(flights: DataFrame, marts: Sequence[Mart]) -> DataFrame:
    """Add the flight-level derived columns required by ``marts``."""
    inputs = (
        [
            *_pre_aggregation_keys(mart.keys),
            mart.only,
            *(measure.column for measure in mart.measures),
        ]
        for mart in marts
    )
    return _with_derived_columns(flights, set().union(*inputs))


def _with_derived_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Add the derived columns listed in ``names``, ignoring any other names."""
    return df.withColumns(
        {name: build() for name, build in _DERIVED_COLUMNS.items() if name in names}
    )


_FLIGHTS = Count("n_flights")
_ARRIVALS = Count("n_with_delay_data", "arr_delay")
_DELAYED = Sum("n_delayed", "delayed", BIGINT)
_CANCELLED = Sum("n_cancelled", "cancelled")


def _mean_measures(weight: Count, *columns: str) -> list[Mean]:
    return [Mean(f"avg_{column}", column, weight.name) for column in columns]


CARRIER_DELAYS = Mart(
    "carrier_delays",
    ("op_carrier", "year"),
    (
        _FLIGHTS,
        _ARRIVALS,
        *_mean_measures(_ARRIVALS, "dep_delay", "arr_delay"),
        _DELAYED,
        _CANCELLED,
    ),
)
CANCELLATIONS_TIME = Mart(
    "cancellations_time",
    ("year", "month", "day_of_week"),
    (_FLIGHTS, _CANCELLED),
)
CANCELLATION_CAUSES = Mart(
    "cancellation_causes",
    ("year", "cancellation_code"),
    (Count("n_cancelled"),),
    only="is_cancelled",
)
AIRPORT_TAXI_OUT = Mart(
    "airport_taxi_out",
    ("origin", "year"),
    (_FLIGHTS, *_mean_measures(_FLIGHTS, "taxi_out", "taxi_in")),
)
AIRPORT_DELAY_CAUSES = Mart(
    "airport_delay_causes",
    ("origin", "year"),
    (_FLIGHTS, *(Sum(f"sum_{cause}", cause) for cause in DELAY_CAUSES)),
)
DISTANCE_CARRIERS = Mart(
    "distance_carriers",
    ("op_carrier", "distance_bucket", "year"),
    (_FLIGHTS, *_mean_measures(_FLIGHTS, "arr_delay", "distance")),
)
ROUTES = Mart(
    "routes",
    ("origin", "dest", "year"),
    (
        _FLIGHTS,
        *_mean_measures(_FLIGHTS, "arr_delay"),
        _DELAYED,
        _CANCELLED,
        *_mean_measures(_FLIGHTS, "distance"),
    ),
)
ROUTE_CARRIER_STATS = Mart(
    "route_carrier_stats",
    ("origin", "dest", "op_carrier", "year"),
    (
        _FLIGHTS,
        _ARRIVALS,
        *_mean_measures(_ARRIVALS, "arr_delay"),
        _DELAYED,
        _CANCELLED,
    ),
)

# Marts in the same family share a scan. The two families read different columns, except for ``cancelled``.
NETWORK_MARTS = (
    CARRIER_DELAYS,
    AIRPORT_TAXI_OUT,
    AIRPORT_DELAY_CAUSES,
    DISTANCE_CARRIERS,
    ROUTES,
    ROUTE_CARRIER_STATS,
)
CALENDAR_MARTS = (CANCELLATIONS_TIME, CANCELLATION_CAUSES)
MART_FAMILIES = (NETWORK_MARTS, CALENDAR_MARTS)
ALL_MARTS = (*NETWORK_MARTS, *CALENDAR_MARTS)
