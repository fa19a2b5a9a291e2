"""Ingest and validate the raw CSV files, which the dataset stores as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import csv_quality
from skytally.plans import end_to_end, ingest
from skytally.queries.routes import BUSIEST_ROUTES_SQL
from skytally.sources.csv_format import HEADER, NUMBER_FIELDS
from skytally.sources.dataset import read_table
from skytally.sources.flight_table import FlightTable
from skytally.sources.line_archive import StagedFiles
from skytally.sources.schemas import DATE, DOUBLE, INT, REPORTED_COLUMNS, STRING
from skytally.sources.scratch import ScratchFolder

_LINES_SQL = r"""
SELECT file_path, line_no, line_text, right(file_path, 8)[:4]::INT AS year,
       line_no <> 1 AND trim(line_text, ' ') <> '' AS is_record,
       [nullif(IF(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM flight_csv_lines WHERE regexp_matches(file_path, '(^|/)[0-9]{4}\.csv$')
"""
_CONVERSION_SQL = {
    STRING: "{0}",
    DATE: "IF(try_cast({0} AS DATE)::VARCHAR = {0} AND length({0}) = 10, try_cast({0} AS DATE), NULL)",
    INT: "IF(regexp_full_match({0}, ' *[-+]?[0-9]+ *'), try_cast({0} AS INT), NULL)",
    DOUBLE: "IF(isfinite(try_cast({0} AS DOUBLE)), try_cast({0} AS DOUBLE), NULL)",
}
_FIELD_SQL = {
    name: f"fields[{position}]" for position, name in enumerate(REPORTED_COLUMNS, 1)
}
_TYPED_FIELDS_SQL = ",\n".join(
    f"{_CONVERSION_SQL[data_type].format(_FIELD_SQL[name])} AS {name}"
    for name, data_type in REPORTED_COLUMNS.items()
)
_BAD_NUMBERS_SQL = ",\n".join(
    f"IF({_FIELD_SQL[name]} IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
    for name in NUMBER_FIELDS
)
_VALIDATED_LINES_SQL = f"""
SELECT *, len(fields) <> 28 AS wrong_width, fields[1] IS NOT NULL AND fl_date IS NULL AS bad_date,
       coalesce({_BAD_NUMBERS_SQL}) AS bad_number
FROM (SELECT *, {_TYPED_FIELDS_SQL} FROM ({_LINES_SQL}))
"""

LOADED_FLIGHTS_WITH_FILE_SQL = (
    f"SELECT {_TYPED_FIELDS_SQL}, year, file_path FROM ({_LINES_SQL}) WHERE is_record"
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_csv_lines")


def ingest_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all yearly CSV files into a new flight table, verifying each year, and return the table."""
    table = FlightTable(spark, ScratchFolder(spark, "flights").path)
    ingest.ingest_archived_lines(_lines(spark, data_dir), table.path)
    return table.read()


LOADED_FLIGHTS_SQL = (
    f"SELECT * EXCLUDE (file_path) FROM ({LOADED_FLIGHTS_WITH_FILE_SQL})"
)


def ingest_one_year(spark: SparkSession, data_dir: str, year: int = 2013) -> DataFrame:
    """Load one year's CSV files into a new flight table and return that year's partition."""
    table = FlightTable(spark, ScratchFolder(spark, "flights").path)
    lines = _lines(spark, data_dir)
    with StagedFiles(
        lines.filter(lines.file_path.endswith(f"{year:04d}.csv"))
    ) as staged:
        if year in staged.bytes_per_year():
            ingest.ingest_year(spark, year, staged, table.path)
    return table.read([year])


LOADED_YEAR_SQL = f"SELECT * FROM ({LOADED_FLIGHTS_SQL}) WHERE year = 2013"


def csv_to_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline (raw CSV, flight table, marts, export) and return the exported busiest routes."""
    with StagedFiles(_lines(spark, data_dir)) as staged:
        return end_to_end.run_busiest_routes_pipeline(
            spark, staged, ScratchFolder(spark, "chain").path
        ).drop("route")


BUSIEST_LOADED_ROUTES_SQL = f"""
WITH flights AS ({LOADED_FLIGHTS_SQL}) SELECT * EXCLUDE (route) FROM ({BUSIEST_ROUTES_SQL})
"""


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's data quality issues that a permissive load would silently convert to nulls."""
    return csv_quality.quality_report(_lines(spark, data_dir))


INGEST_QUALITY_REPORT_SQL = f"""
SELECT file_path, year, bool_or(line_no = 1 AND line_text = '{HEADER}') AS header_ok,
       count(*) FILTER (line_no <> 1 AND NOT is_record) AS n_blank,
       count(*) FILTER (is_record) AS n_rows,
       count(*) FILTER (is_record AND wrong_width) AS n_wrong_width,
       count(*) FILTER (is_record AND bad_date) AS n_bad_date,
       count(bad_number) FILTER (is_record) AS n_bad_number,
       count(*) FILTER (is_record AND year(fl_date) <> year) AS n_year_mismatch
FROM ({_VALIDATED_LINES_SQL}) GROUP BY ALL
"""


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the well-formed lines and return the quarantined lines, each with its first validation error."""
    scratch = ScratchFolder(spark, "strict-load")
    return ingest.ingest_with_quarantine(
        _lines(spark, data_dir), scratch / "flights", scratch / "quarantine"
    ).drop("year")


QUARANTINED_LINES_SQL = f"""
SELECT file_path, line_no, line_text,
       CASE WHEN wrong_width THEN 'wrong_width' WHEN bad_date THEN 'bad_date' ELSE 'bad_number' END AS reason,
       CASE WHEN wrong_width THEN NULL WHEN bad_date THEN 'fl_date' ELSE bad_number END AS bad_column
FROM ({_VALIDATED_LINES_SQL}) WHERE is_record AND (wrong_width OR bad_date OR bad_number IS NOT NULL)
"""
