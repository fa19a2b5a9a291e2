"""Batch processing of recommendation requests, each with its own settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    struct,
    transform,
    trim,
    upper,
)

from skytally.functions import risk
from skytally.functions.flight import all_not_null
from skytally.operators.marts import ROUTE_CARRIER_STATS
from skytally.settings import DEFAULT_WEIGHTS, DEFAULT_YEARS, MIN_ROUTE_CARRIER_FLIGHTS
from skytally.sources.schemas import ROUTE_KEY
from skytally.sources.scratch import ScratchFolder, broadcast_if_small

# A route and year range with more requests than this is salted across tasks.
REQUESTS_PER_SALT = 200_000

_DEFAULT_SETTINGS = {
    "year_from": DEFAULT_YEARS.first,
    "year_to": DEFAULT_YEARS.last,
    "min_flights": MIN_ROUTE_CARRIER_FLIGHTS,
    "w_delay": DEFAULT_WEIGHTS.delay,
    "w_cancel": DEFAULT_WEIGHTS.cancel,
    "w_avg": DEFAULT_WEIGHTS.average,
}
_ROUTE_RANGE_KEY = [*ROUTE_KEY, "year_from", "year_to"]


def answer_requests(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the candidate count, the safest carrier and its risk score for each row of ``requests``."""
    return _with_candidates(requests, stats).selectExpr(
        "request_id",
        "bigint(coalesce(array_size(candidates), 0)) AS n_candidates",
        "array_min(candidates).op_carrier AS op_carrier",
        "array_min(candidates).risk_score AS risk_score",
    )


def count_unanswered_requests(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Count the requests with no candidate, grouped by requested route and first matching ``reason``."""
    reason = """
        CASE WHEN coalesce(origin, '') = '' OR coalesce(dest, '') = '' THEN 'airport_missing'
             WHEN year_from > year_to THEN 'years_reversed'
             WHEN carriers IS NULL THEN 'not_flown'
             ELSE 'too_few_flights' END"""
    return (
        _with_candidates(requests, stats)
        .filter("coalesce(array_size(candidates), 0) = 0")
        .groupBy(*ROUTE_KEY, expr(reason).alias("reason"))
        .agg(count("*").alias("n_requests"))
    )


def _with_candidates(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the ``carriers`` for each request's route and years, and its ``candidates``, whose minimum is the safest.

    Yearly stats are rolled up once per distinct route and year range requested. Each request then filters and
    scores that small carrier array with its own threshold and weights. The request log is scanned only once.
    """
    scratch = ScratchFolder(requests.sparkSession, "requests")
    normalized = scratch.store("asked", _normalize_requests(requests))
    n_salts = ceil(count("*") / REQUESTS_PER_SALT).alias("n_salts")
    route_ranges = scratch.store(
        "selections", normalized.groupBy(*_ROUTE_RANGE_KEY).agg(n_salts)
    )
    salted = normalized.join(
        broadcast_if_small(route_ranges.filter("n_salts > 1")), _ROUTE_RANGE_KEY, "left"
    ).selectExpr(
        *normalized.columns, "pmod(xxhash64(request_id), coalesce(n_salts, 1)) AS salt"
    )
    route_carriers = _collect_route_carriers(route_ranges, stats).selectExpr(
        "*", "explode(sequence(0, n_salts - 1)) AS salt"
    )
    joined = salted.join(route_carriers, [*_ROUTE_RANGE_KEY, "salt"], "left")
    eligible = F.filter(
        "carriers", lambda carrier: carrier.n_flights >= col("min_flights")
    )
    return joined.withColumn(
        "candidates", transform(transform(eligible, _score_carrier), _sort_key)
    )


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Trim and uppercase user-entered airport codes, and fill null settings with their defaults."""
    return requests.select(
        "request_id",
        *(upper(trim(airport)).alias(airport) for airport in ROUTE_KEY),
        *(
            coalesce(setting, lit(default)).alias(setting)
            for setting, default in _DEFAULT_SETTINGS.items()
        ),
    )


def _collect_route_carriers(route_ranges: DataFrame, stats: DataFrame) -> DataFrame:
    """Collect a ``carriers`` array for each requested route and year range, with one struct per operating carrier."""
    carrier_metrics = struct(
        "op_carrier",
        "n_flights",
        risk.p_delayed().alias("p_delayed"),
        risk.p_cancelled().alias("p_cancelled"),
        "avg_arr_delay",
    )
    return (
        route_ranges.join(stats.filter(all_not_null("op_carrier")), ROUTE_KEY)
        .filter("year BETWEEN year_from AND year_to")
        .groupBy(*route_ranges.columns, "op_carrier")
        .agg(*ROUTE_CARRIER_STATS.merged_measures())
        .groupBy(*route_ranges.columns)
        .agg(collect_list(carrier_metrics).alias("carriers"))
    )


def _score_carrier(carrier: Column) -> Column:
    weights = (col("w_delay"), col("w_cancel"), col("w_avg"))
    score = risk.weighted_risk(
        weights, carrier.p_delayed, carrier.p_cancelled, carrier.avg_arr_delay
    )
    return struct(carrier.op_carrier.alias("op_carrier"), score.alias("risk_score"))


def _sort_key(scored: Column) -> Column:
    return risk.risk_sort_key(
        scored.risk_score,
        *(scored[name].alias(name) for name in ("op_carrier", "risk_score")),
    )
