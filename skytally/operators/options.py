"""Carrier, airport and route selection lists, covering all years of a mart.

Positions are assigned after deduplicating the mart to one row per carrier or airport.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from skytally.functions.flight import all_not_null
from skytally.functions.labels import with_carrier_label
from skytally.sources.schemas import ROUTE_KEY


def _distinct_codes(df: DataFrame, *columns: str) -> DataFrame:
    return df.filter(all_not_null(*columns)).select(*columns).distinct()


def _position(column: str, *partition_by: str) -> Column:
    return row_number().over(Window.partitionBy(*partition_by).orderBy(column))


def _is_default_option(column: str, preferred: str, *partition_by: str) -> Column:
    return (
        row_number().over(
            Window.partitionBy(*partition_by).orderBy(col(column) != preferred, column)
        )
        == 1
    )


def get_default_route(route_mart: DataFrame, origin: str, dest: str) -> tuple[str, str]:
    """Return the default route of :func:`route_options`, or the preferred route if the mart has none."""
    preference_order = [col("origin") != origin, "origin", col("dest") != dest, "dest"]
    first_route = (
        route_mart.filter(all_not_null(*ROUTE_KEY))
        .select(*ROUTE_KEY)
        .orderBy(*preference_order)
        .first()
    )
    return tuple(first_route) if first_route else (origin, dest)


def carrier_options(carrier_delays: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return the carriers that have flights, labelled and numbered in code order."""
    labelled = with_carrier_label(
        _distinct_codes(carrier_delays, "op_carrier"), carriers
    )
    return labelled.select(
        "op_carrier", "carrier", _position("op_carrier").alias("list_position")
    ).orderBy("op_carrier")


def airport_options(airport_mart: DataFrame, preferred: str) -> DataFrame:
    """Return the origins numbered in code order. The default is ``preferred`` if present, otherwise the first."""
    return (
        _distinct_codes(airport_mart, "origin")
        .select(
            "origin",
            _position("origin").alias("origin_position"),
            _is_default_option("origin", preferred).alias("default_origin"),
        )
        .orderBy("origin")
    )


def route_options(
    route_mart: DataFrame, preferred_origin: str, preferred_dest: str
) -> DataFrame:
    """Return the origins as in :func:`airport_options`, each with numbered destinations and a default destination."""
    routes = _distinct_codes(route_mart, *ROUTE_KEY).withColumns(
        {
            "dest_position": _position("dest", "origin"),
            "default_dest": _is_default_option("dest", preferred_dest, "origin"),
        }
    )
    origins = airport_options(routes.filter("dest_position = 1"), preferred_origin)
    return routes.join(origins, "origin").select(
        *ROUTE_KEY, "origin_position", "dest_position", "default_origin", "default_dest"
    )
