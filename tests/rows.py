"""Helpers for building small test inputs. All flights, carriers and airports are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.sources import schemas
from skytally.sources.csv_format import HEADER

START_OF_MARCH = datetime(2019, 3, 1, tzinfo=timezone.utc)

CARRIER_NAMES = [
    {"op_carrier": "AA", "carrier_name": "Amber Arrow"},
    {"op_carrier": "DL", "carrier_name": "Dune Lark"},
    {"op_carrier": "UA", "carrier_name": "Upland Aero"},
]

_ON_TIME_FLIGHT = dict.fromkeys(schemas.FLIGHT_COLUMNS) | {
    "op_carrier": "QV",
    "op_carrier_fl_num": 1,
    "origin": "QAV",
    "dest": "XLO",
    "crs_dep_time": 900.0,
    "dep_delay": 0.0,
    "taxi_out": 10.0,
    "taxi_in": 5.0,
    "arr_delay": 0.0,
    "cancelled": 0.0,
    "diverted": 0.0,
    "distance": 700.0,
}


def make_flight(year: int = 2013, **changes) -> dict:
    """Return an on-time flight on June 1 of ``year``, with fields overridden by ``changes``."""
    return _ON_TIME_FLIGHT | {"fl_date": date(year, 6, 1), "year": year} | changes


def make_correction(
    correction_id: int, hour: int = 0, withdrawn: bool = False, **changes
) -> dict:
    issued_at = START_OF_MARCH + timedelta(hours=hour)
    return {
        "correction_id": correction_id,
        "issued_at": issued_at,
        "withdrawn": withdrawn,
    } | make_flight(**changes)


def route_request(request_id: int, hour: int = 0, **changes) -> dict:
    requested_at = START_OF_MARCH + timedelta(hours=hour)
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "origin": "QAV",
        "dest": "XLO",
    } | changes


def make_csv_line(**changes) -> str:
    """Format a :func:`make_flight` row for a yearly CSV file. Overrides may be any text, to simulate invalid fields."""
    row = make_flight(**changes)
    return "".join(
        f"{'' if row[name] is None else row[name]},"
        for name in schemas.REPORTED_COLUMNS
    )


def make_archive_rows(file_path: str, *lines: str) -> list[dict]:
    """Return one line archive row for each line of a file, numbered from 1."""
    return [
        {"file_path": file_path, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def values(
    rows: Iterable[dict], schema: StructType = schemas.FLIGHTS_SCHEMA
) -> list[tuple]:
    return [tuple(row[name] for name in schema.names) for row in rows]


def create_df(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType = schemas.FLIGHTS_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    )


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType = schemas.FLIGHTS_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_csv(path: Path, *lines: str, header: str = HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [header, *lines]), encoding="utf-8")


def get_parquet_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``directory``, to verify that none were rewritten."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }
    assert mtimes, f"no data file below {directory}"
    return mtimes
