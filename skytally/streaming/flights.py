"""Tables updated incrementally from a stream of flights. There is no watermark, so late data is never dropped."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.flight import all_not_null, fingerprint, is_cancelled
from skytally.functions.numeric import percentage
from skytally.operators import recommendation
from skytally.operators.marts import ROUTE_CARRIER_STATS, Mart
from skytally.settings import DEFAULT_WEIGHTS, MIN_ROUTE_CARRIER_FLIGHTS, RiskWeights
from skytally.sources.mart_store import mart_table
from skytally.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    ROUTE_CARRIER_KEY,
    STRING,
    build_schema,
)
from skytally.sources.year_table import YearTable, read_parquet_table
from skytally.streaming.ledger import record_batch
from skytally.streaming.runner import start_foreach_batch, upsert_aggregates

BEST_CARRIERS_SCHEMA = build_schema(
    {
        "origin": STRING,
        "dest": STRING,
        "op_carrier": STRING,
        "n_flights": BIGINT,
        "risk_score": DOUBLE,
    }
)
WEEKLY_CANCELLATIONS_SCHEMA = build_schema(
    {
        "origin": STRING,
        "week_start": DATE,
        "n_flights": BIGINT,
        "n_cancelled": BIGINT,
        "pct_cancelled": DOUBLE,
        "year": INT,
    }
)


def maintain_mart(
    flights: DataFrame,
    mart: Mart,
    results_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update a mart in the results directory, where the views and the export read it as usual.

    The streaming state holds each group's aggregates, and each batch upserts the groups that changed.
    """
    table_dir = mart_table(flights.sparkSession, results_dir, mart).path

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert_aggregates(updates_df, table_dir, mart.keys)

    return start_foreach_batch(
        mart.of(flights), "update", write_batch, table_dir, checkpoint_dir, every
    )


def maintain_best_carriers(
    flights: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    min_flights: int = MIN_ROUTE_CARRIER_FLIGHTS,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> StreamingQuery:
    """Maintain a table of the lowest-risk carrier for each route across all years.

    A carrier with no new flights can still move into first place, so every batch ranks all aggregates
    in the state. State size grows with the number of routes and carriers, not flights.
    """

    def write_batch(stats_df: DataFrame, batch_id: int) -> None:
        best_df = recommendation.select_safest_per_route(
            recommendation.candidates(stats_df, None, min_flights, weights)
        )
        # Overwrite a single partition so the previous results stay readable until the new ones are fully written.
        writer = best_df.select(
            *BEST_CARRIERS_SCHEMA.names, lit("latest").alias("edition")
        ).write.partitionBy("edition")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            table_dir
        )

    stats_df = replace(ROUTE_CARRIER_STATS, keys=tuple(ROUTE_CARRIER_KEY)).of(
        flights.filter(all_not_null(*ROUTE_CARRIER_KEY))
    )
    return start_foreach_batch(
        stats_df, "complete", write_batch, table_dir, checkpoint_dir, every
    )


def maintain_weekly_cancellations(
    flights: DataFrame, table_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain cancellation counts per airport and Monday-to-Sunday week, partitioned by the year of the Monday.

    Duplicate rows are counted once, even if their ``year`` differs. To detect arbitrarily late duplicates,
    the stream's ledger stores a 128-bit fingerprint of every row with its airport and week. Each batch
    writes weekly deltas for its new rows, then recomputes the affected weeks by summing the deltas of all batches.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        recorded = record_batch(
            batch_df,
            batch_id,
            checkpoint_dir,
            ["high", "low", "origin", "week_start"],
            "week_start",
        )
        group_keys = ["year", "origin", "week_start"]
        deltas_dir = f"{checkpoint_dir}/added"
        count_exprs = count("*").alias("n_flights"), count_if("is_cancelled").alias(
            "n_cancelled"
        )
        deltas_df = recorded.new.groupBy(*group_keys).agg(*count_exprs)
        deltas_df.write.mode("overwrite").parquet(f"{deltas_dir}/batch={batch_id}")
        updated_df = (
            read_parquet_table(batch_df.sparkSession, deltas_dir, deltas_df.schema)
            .filter(recorded.days)
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in ("n_flights", "n_cancelled")))
            .withColumn("pct_cancelled", percentage("n_cancelled", "n_flights"))
        )
        table = YearTable(batch_df.sparkSession, table_dir, WEEKLY_CANCELLATIONS_SCHEMA)
        table.open_for_change()
        unchanged_df = table.read(recorded.years).filter(~recorded.days)
        table.rewrite_years(
            unchanged_df.unionByName(updated_df).hint("rebalance", "year"),
            recorded.years,
        )

    fingerprinted_df = flights.filter(all_not_null("origin", "fl_date")).select(
        "origin",
        trunc("fl_date", "week").alias("week_start"),
        is_cancelled().alias("is_cancelled"),
        *fingerprint(),
    )
    return start_foreach_batch(
        fingerprinted_df, "append", write_batch, table_dir, checkpoint_dir, every
    )
