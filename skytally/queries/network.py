"""Graph analysis of the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import components, importance
from skytally.operators.marts import ROUTES
from skytally.sources.dataset import read_flights


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank over the full flight network."""
    return importance.airport_pagerank(ROUTES.of(read_flights(spark, data_dir)))


def daily_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of each day's airport graph, using non-cancelled flights as edges."""
    return components.daily_components(read_flights(spark, data_dir))


DAILY_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE ends AS (
    SELECT fl_date, unnest([origin, dest]) AS here, unnest([dest, origin]) AS there, cancelled
    FROM flights WHERE fl_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL),
reach(fl_date, airport, reached) AS (
    SELECT fl_date, here, here FROM ends
    UNION
    SELECT reach.fl_date, airport, there FROM reach JOIN ends ON ends.fl_date = reach.fl_date AND here = reached
    WHERE cancelled IS DISTINCT FROM 1)
SELECT fl_date, airport, min(reached) AS component, count(*) AS component_size FROM reach GROUP BY ALL
"""
