"""Updates to previously loaded flights: full-year reloads and corrections to individual flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    unix_date,
    when,
)

from skytally.functions.flight import all_not_null, delayed
from skytally.functions.numeric import sum_or_zero
from skytally.operators.bloom import bloom_filter_predicate
from skytally.session import get_core_parallelism
from skytally.sources.schemas import FLIGHT_COLUMNS, FLIGHT_KEY
from skytally.sources.sorting import num_sort_partitions


def get_latest_revisions(reloads: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the flights in each year's latest revision, and the sorted list of those years.

    The revisions are collected into a literal filter, which allows predicate pushdown and avoids a join on a
    handful of years.
    """
    latest = dict(reloads.groupBy("year").max("revision").collect())
    is_latest = " OR ".join(
        f"(year = {year:d} AND revision = {revision:d})"
        for year, revision in latest.items()
    )
    return reloads.filter(is_latest or "false").drop("revision"), sorted(latest)


def diff_reloads(flights: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return the flight keys that each year's latest reload would add, remove or change.

    Both sides are counted per distinct row instead of being joined. This makes the comparison null-safe,
    detects changes in duplicate counts, and avoids join fan-out on keys with many rows.
    """
    latest_reloads, years = get_latest_revisions(reloads)
    old = flights.filter(col("year").isin(*years)).withColumn("is_new", lit(False))
    new = latest_reloads.withColumn("is_new", lit(True))
    change_type = (
        when(col("n_old") == 0, "added")
        .when(col("n_new") == 0, "removed")
        .otherwise("changed")
    )
    return (
        old.unionByName(new)
        .groupBy(*FLIGHT_COLUMNS)
        .agg(count_if(~col("is_new")).alias("n_old"), count_if("is_new").alias("n_new"))
        .groupBy("year", *FLIGHT_KEY)
        .agg(
            bool_or(col("n_old") != col("n_new")).alias("differs"),
            F.sum("n_old").alias("n_old"),
            F.sum("n_new").alias("n_new"),
        )
        .filter("differs")
        .select("year", *FLIGHT_KEY, change_type.alias("change_type"), "n_old", "n_new")
    )


def reload_coverage(flights: DataFrame, reloads: DataFrame) -> DataFrame:
    """Report each reload's date coverage, with counts of the stored days it omits and of their flights.

    Missing days indicate a truncated reload. Both sides are aggregated by day before the join.
    """
    _, years = get_latest_revisions(reloads)
    stored_flights = flights.filter(col("year").isin(*years) & all_not_null("fl_date"))
    daily_counts = stored_flights.groupBy("year", "fl_date").agg(
        count("*").alias("n_stored")
    )
    yearly_counts = daily_counts.groupBy("year").agg(
        count("*").alias("all_days"), F.sum("n_stored").alias("all_rows")
    )
    return (
        reloads.groupBy("year", "revision", "fl_date")
        .agg(count("*").alias("n_flights"))
        .join(daily_counts, ["year", "fl_date"], "left")
        .join(yearly_counts, "year", "left")
        .groupBy("year", "revision")
        .agg(
            F.sum("n_flights").alias("n_flights"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
            count("fl_date").alias("n_days"),
            expr("coalesce(max(all_days), 0) - count(n_stored) AS n_days_lost"),
            expr(
                "coalesce(max(all_rows), 0) - coalesce(sum(n_stored), 0) AS n_flights_lost"
            ),
        )
    )


def rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that cannot identify a flight because a key column is null."""
    return corrections.filter(~all_not_null(*FLIGHT_KEY))


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each flight, including withdrawals. Ties go to the highest ID."""
    non_key_columns = [name for name in corrections.columns if name not in FLIGHT_KEY]
    return (
        corrections.filter(all_not_null(*FLIGHT_KEY))
        .groupBy(*FLIGHT_KEY)
        .agg(
            expr(
                f"max_by(struct({', '.join(non_key_columns)}), struct(issued_at, correction_id)) AS winner"
            )
        )
        .select(*FLIGHT_KEY, "winner.*")
    )


def get_upserted_flights(latest_corrections: DataFrame) -> DataFrame:
    """Return the flights to upsert from the output of :func:`get_latest_corrections`."""
    return latest_corrections.filter("NOT withdrawn").selectExpr(*FLIGHT_COLUMNS)


def within_corrected_dates(latest_corrections: DataFrame) -> Column:
    """Return a predicate matching flights between the first and last corrected date of their calendar year.

    Unlike a join, the predicate is pushed down to the scan, which skips row groups outside those dates. The
    ``year`` column cannot be used for this, since a flight's stored year may differ from the year of its date.
    """
    epoch_day = unix_date("fl_date")
    date_ranges = (
        latest_corrections.groupBy(F.year("fl_date"))
        .agg(F.min(epoch_day), F.max(epoch_day))
        .collect()
    )
    range_template = (
        "fl_date BETWEEN date_from_unix_date({:d}) AND date_from_unix_date({:d})"
    )
    return expr(
        " OR ".join(
            range_template.format(first, last) for _, first, last in date_ranges
        )
        or "false"
    )


def _prefilter_corrected_flights(
    flights: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Filter to the corrected flights without a shuffle. The result may include a few false positives."""
    return flights.filter(
        within_corrected_dates(latest_corrections)
        & bloom_filter_predicate(latest_corrections, FLIGHT_KEY)
    )


def correction_impact(flights: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Count the rows that ``latest_corrections`` remove and add per carrier and year, with the net change in totals.

    Duplicate flight keys are aggregated before the join with the corrections.
    """
    metrics = {
        "delayed_change": delayed(),
        "cancelled_change": "cancelled",
        "delay_minutes_change": "arr_delay",
    }

    def compute_flight_deltas(df: DataFrame, sign: int) -> DataFrame:
        deltas = (
            (sign * sum_or_zero(value)).alias(name) for name, value in metrics.items()
        )
        return df.groupBy(*FLIGHT_KEY, "year").agg(
            (sign * count("*")).alias("n_rows"), *deltas
        )

    return (
        compute_flight_deltas(
            _prefilter_corrected_flights(flights, latest_corrections), -1
        )
        .join(latest_corrections.select(*FLIGHT_KEY), FLIGHT_KEY, "left_semi")
        .unionByName(compute_flight_deltas(get_upserted_flights(latest_corrections), 1))
        .groupBy("op_carrier", "year")
        .agg(
            expr("sum(greatest(-n_rows, 0)) AS n_removed"),
            expr("sum(greatest(n_rows, 0)) AS n_added"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )


def find_superseded_flights(
    stored_flights: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Return the flight keys that ``latest_corrections`` replace or delete, with the files and blocks containing them.

    ``stored_flights`` must include ``file_name`` and ``block``. Keys are deduplicated within each block
    before the join with the corrections.
    """
    locations = (
        _prefilter_corrected_flights(stored_flights, latest_corrections)
        .select(*FLIGHT_KEY, "year", "file_name", "block")
        .distinct()
    )
    return locations.join(
        latest_corrections.select(*FLIGHT_KEY), FLIGHT_KEY, "left_semi"
    )


def apply_corrections(
    stored_flights: DataFrame, superseded: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Remove the rows found by :func:`find_superseded_flights` from ``stored_flights`` and add the upserts.

    Only flights that pass a Bloom filter are joined. The result is range-partitioned by year and date, so each
    task writes to one or two years and the next merge can skip files by date. Both steps use the block as a salt
    to spread duplicate flights across tasks. The partition count scales with the row count, but is left unset
    for small inputs so that Spark can coalesce the partitions.
    """
    maybe_superseded = bloom_filter_predicate(superseded, FLIGHT_KEY)
    false_positives = stored_flights.filter(maybe_superseded).join(
        superseded, [*FLIGHT_KEY, "block"], "left_anti"
    )
    upserts = get_upserted_flights(latest_corrections).withColumn(
        "block", F.hash(*FLIGHT_KEY)
    )
    n_partitions = num_sort_partitions(
        stored_flights.count() + latest_corrections.count()
    )
    partition_args = (
        [max(n_partitions, get_core_parallelism(stored_flights.sparkSession))]
        if n_partitions > 1
        else []
    )
    return (
        stored_flights.filter(~maybe_superseded)
        .unionByName(false_positives)
        .select(*upserts.columns)
        .union(upserts)
        .repartitionByRange(*partition_args, "year", "fl_date", "block")
        .sortWithinPartitions("year", "fl_date")
        .drop("block")
    )
