"""Detect CSV errors that permissive parsing hides. Input: one ``file_path``, ``line_no``, ``line_text`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, year

from skytally.sources import csv_format
from skytally.sources.line_archive import is_record, filter_year_file_lines


def quality_report(lines: DataFrame) -> DataFrame:
    """Report header validity, record count and the count of each validation error for every yearly file."""
    error_conditions = {
        "n_wrong_width": col("wrong_width"),
        "n_bad_date": col("bad_date"),
        "n_bad_number": col("bad_number").isNotNull(),
        "n_year_mismatch": year("fl_date") != col("year"),
    }
    is_header = col("line_no") == 1
    return (
        csv_format.with_validation_errors(filter_year_file_lines(lines))
        .groupBy("file_path", "year")
        .agg(
            bool_or(is_header & (col("line_text") == csv_format.HEADER)).alias(
                "header_ok"
            ),
            count_if(~is_header & csv_format.is_blank("line_text")).alias("n_blank"),
            count_if(is_record()).alias("n_rows"),
            *(
                count_if(condition & is_record()).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
    )


def split_by_validity(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid, typed flights and malformed lines tagged with their first validation error.

    The errors are ``wrong_width``, ``bad_date`` and ``bad_number``; the last two also set ``bad_column``.
    """
    records = filter_year_file_lines(lines).filter(is_record())
    invalid_records = csv_format.with_validation_errors(records).filter(
        csv_format.HAS_ERROR_SQL
    )
    malformed = invalid_records.selectExpr(
        "file_path",
        "line_no",
        "line_text",
        "CASE WHEN wrong_width THEN 'wrong_width' WHEN bad_date THEN 'bad_date' ELSE 'bad_number' END AS reason",
        "CASE WHEN wrong_width THEN NULL WHEN bad_date THEN 'fl_date' ELSE bad_number END AS bad_column",
        "year",
    )
    return csv_format.parse_valid_flights(records, "year"), malformed
