"""Streaming job that answers recommendation requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from skytally.operators.marts import ROUTE_CARRIER_STATS
from skytally.operators.requests import answer_requests
from skytally.sources.mart_store import read_mart
from skytally.sources.schemas import BIGINT, DOUBLE, STRING, build_schema
from skytally.streaming.ledger import record_batch
from skytally.streaming.runner import start_foreach_batch

ANSWERS_SCHEMA = build_schema(
    {
        "request_id": BIGINT,
        "n_candidates": BIGINT,
        "op_carrier": STRING,
        "risk_score": DOUBLE,
    }
)


def answer_request_stream(
    requests: DataFrame,
    marts_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one answer per request ID, using the stored marts as of the request's arrival.

    Retries are exact duplicates of a request and are dropped however late they arrive. Each batch writes its own
    ``batch=<id>`` partition, so a batch replayed after a restart overwrites its previous answers.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests_df = record_batch(
            batch_df, batch_id, checkpoint_dir, ["request_id"], "utc_day"
        ).new
        stats_df = read_mart(batch_df.sparkSession, marts_dir, ROUTE_CARRIER_STATS)
        answer_requests(new_requests_df, stats_df).write.mode("overwrite").parquet(
            f"{table_dir}/batch={batch_id}"
        )

    utc_day = expr(
        "date_from_unix_date(int(coalesce(unix_seconds(requested_at), 0) div 86400))"
    )
    return start_foreach_batch(
        requests.withColumn("utc_day", utc_day),
        "append",
        write_batch,
        table_dir,
        checkpoint_dir,
        every,
    )
