"""Queries that inspect their input before building a plan must handle empty tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from skytally.queries.catalog import discover_queries
from skytally.sources.dataset import TABLE_SCHEMAS, table_path
from tests.rows import write_parquet


@pytest.mark.parametrize(
    "name",
    [
        "build_clean_flight_table",
        "carrier_schedule_padding",
        "correction_impact",
        "corrections_to_recommendations",
        "missed_connection_risk",
        "reload_coverage",
        "taxi_out_by_queue_length",
        "upsert_flight_corrections",
        "wait_after_cancellation",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    for table, schema in TABLE_SCHEMAS.items():
        write_parquet(Path(table_path(str(tmp_path), table)), [], schema)
    assert discover_queries()[name](spark, str(tmp_path)).collect() == []
