"""Explicit input schemas, which avoid an extra pass over the data for schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(columns: dict[str, DataType]) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields of an on-time performance record, in the column order of the yearly CSV files.
REPORTED_COLUMNS = {
    "fl_date": DATE,
    "op_carrier": STRING,
    "op_carrier_fl_num": INT,
    "origin": STRING,
    "dest": STRING,
    "crs_dep_time": DOUBLE,
    "dep_time": DOUBLE,
    "dep_delay": DOUBLE,
    "taxi_out": DOUBLE,
    "wheels_off": DOUBLE,
    "wheels_on": DOUBLE,
    "taxi_in": DOUBLE,
    "crs_arr_time": DOUBLE,
    "arr_time": DOUBLE,
    "arr_delay": DOUBLE,
    "cancelled": DOUBLE,
    "cancellation_code": STRING,
    "diverted": DOUBLE,
    "crs_elapsed_time": DOUBLE,
    "actual_elapsed_time": DOUBLE,
    "air_time": DOUBLE,
    "distance": DOUBLE,
    "carrier_delay": DOUBLE,
    "weather_delay": DOUBLE,
    "nas_delay": DOUBLE,
    "security_delay": DOUBLE,
    "late_aircraft_delay": DOUBLE,
}

# ``year`` comes from the source file name and may differ from the year of fl_date.
FLIGHT_COLUMNS = {**REPORTED_COLUMNS, "year": INT}
CORRECTION_COLUMNS = {
    "correction_id": BIGINT,
    "issued_at": TIMESTAMP,
    "withdrawn": BOOLEAN,
    **FLIGHT_COLUMNS,
}

# The natural key of a flight. The feed does not guarantee that it is non-null or unique.
FLIGHT_KEY = ["fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest"]
ROUTE_KEY = ["origin", "dest"]
ROUTE_CARRIER_KEY = ["origin", "dest", "op_carrier"]

FLIGHTS_SCHEMA = build_schema(FLIGHT_COLUMNS)
CLEAN_FLIGHTS_SCHEMA = build_schema({**FLIGHT_COLUMNS, "n_source_rows": BIGINT})
RELOADS_SCHEMA = build_schema({"revision": INT, **FLIGHT_COLUMNS})
CORRECTIONS_SCHEMA = build_schema(CORRECTION_COLUMNS)
CSV_LINES_SCHEMA = build_schema(
    {"file_path": STRING, "line_no": BIGINT, "line_text": STRING}
)
CARRIERS_SCHEMA = build_schema({"op_carrier": STRING, "carrier_name": STRING})
ROUTE_REQUESTS_SCHEMA = build_schema(
    {
        "request_id": BIGINT,
        "requested_at": TIMESTAMP,
        "origin": STRING,
        "dest": STRING,
        "year_from": INT,
        "year_to": INT,
        "min_flights": INT,
        "w_delay": DOUBLE,
        "w_cancel": DOUBLE,
        "w_avg": DOUBLE,
    }
)
