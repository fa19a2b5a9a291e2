"""File naming, field layout and validation rules for the yearly CSV files.

The lenient load (batch and streaming), the strict load and the quality report all share one parsing
function, so they interpret every line the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_csv,
    isnull,
    lit,
    substring,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DataType

from skytally.sources.schemas import DATE, DOUBLE, INT, REPORTED_COLUMNS, STRING

YEAR_FILE_GLOB = "[0-9][0-9][0-9][0-9].csv"
_YEAR_FILE_PATTERN = r"^[0-9]{4}\.csv\z"

# Every line has a trailing comma, which adds an empty 28th field. Its name in the header is an export artifact.
HEADER = ",".join([*(name.upper() for name in REPORTED_COLUMNS), "Unnamed: 27"])
_FIELDS = {**REPORTED_COLUMNS, "trailing_field": STRING}
NUMBER_FIELDS = [
    name for name, data_type in REPORTED_COLUMNS.items() if data_type in (INT, DOUBLE)
]

HAS_ERROR_SQL = "wrong_width OR bad_date OR bad_number IS NOT NULL"

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
    # The parser fails the whole job on a line with more fields than this, and a corrupt line can be all commas.
    "maxColumns": str(1 << 20),
}

# Values that Spark's parser accepts but that are invalid for a flight: NaN, infinities, Java literals such as
# 12d and 0x1p3, and years beyond four digits.
_INVALID_VALUE_SQL = {
    DOUBLE: "abs(typed.{0}) >= double('Infinity') OR as_text.{0} RLIKE '[dDfFxX]'",
    DATE: "typed.{0} NOT BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'",
}
_JAVA_NUMBER_HINT_PATTERN = "[.-9][dDfFxX]"
_VALUE_EXPRS = [
    f"IF({_INVALID_VALUE_SQL.get(data_type, 'false').format(name)}, NULL, typed.{name}) AS {name}"
    for name, data_type in REPORTED_COLUMNS.items()
]

# Fast path: a line matching these patterns is well-formed as long as its date is valid. Most lines match, and
# the regex check is much cheaper than parsing.
_SIMPLE_FIELD_PATTERNS = {
    DATE: "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}",
    STRING: '[^",]*+',
    INT: "[0-9]{0,9}+",
    DOUBLE: r"(?:-?[0-9]{1,15}+(?:\.[0-9]++)?+)?+",
}
_SIMPLE_LINE_PATTERN = (
    "^"
    + ",".join(_SIMPLE_FIELD_PATTERNS[data_type] for data_type in _FIELDS.values())
    + r"\z"
)


def file_year(path: Column | str) -> Column:
    """Extract the year from the path of a ``YYYY.csv`` file, or return null for any other file."""
    name = substring_index(path, "/", -1)
    return when(name.rlike(_YEAR_FILE_PATTERN), name.substr(1, 4).cast("int"))


def is_blank(text: Column | str) -> Column:
    return trim(text) == ""


def parse_flights(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``line_text`` by position into the 27 flight columns (null if invalid), plus ``passthrough_cols``."""
    return _with_parsed_columns(
        lines, lit(True), col("line_text").rlike(_JAVA_NUMBER_HINT_PATTERN)
    ).select(*REPORTED_COLUMNS, *passthrough_cols)


def parse_valid_flights(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Like :func:`parse_flights`, but drop the lines that :func:`with_validation_errors` would flag."""
    validated = _with_parsed_columns(
        lines, lit(True), _fast_path_date().isNull()
    ).selectExpr("*", *_validation_error_exprs())
    return validated.filter(f"NOT ({HAS_ERROR_SQL})").select(
        *REPORTED_COLUMNS, *passthrough_cols
    )


def with_validation_errors(lines: DataFrame) -> DataFrame:
    """Validate ``line_text``, adding ``fl_date``, ``wrong_width``, ``bad_date`` and the first ``bad_number`` field."""
    with_date = lines.withColumn("plain_date", _evaluate_once(_fast_path_date()))
    needs_parsing = isnull("plain_date")
    date_expr = "coalesce(plain_date, fl_date) AS fl_date"
    return _with_parsed_columns(with_date, needs_parsing, needs_parsing).selectExpr(
        *lines.columns, date_expr, *_validation_error_exprs()
    )


def _fast_path_date() -> Column:
    return when(
        col("line_text").rlike(_SIMPLE_LINE_PATTERN),
        substring("line_text", 1, 10).try_cast("date"),
    )


def _with_parsed_columns(
    lines: DataFrame, needs_parsing: Column, needs_validation: Column
) -> DataFrame:
    """Parse the flight columns where ``needs_parsing``, and raw strings into ``as_text`` where ``needs_validation``."""
    raw_fields = _parse({**dict.fromkeys(_FIELDS, STRING), "misfit": STRING})
    return (
        lines.withColumn("typed", _evaluate_once(when(needs_parsing, _parse(_FIELDS))))
        .withColumn("as_text", _evaluate_once(when(needs_validation, raw_fields)))
        .selectExpr(*lines.columns, "as_text", *_VALUE_EXPRS)
    )


def _validation_error_exprs() -> list[str]:
    def is_invalid(name: str) -> str:
        return f"as_text.{name} IS NOT NULL AND {name} IS NULL"

    bad_number_cases = " ".join(
        f"WHEN {is_invalid(name)} THEN '{name}'" for name in NUMBER_FIELDS
    )
    return [
        "as_text.misfit IS NOT NULL AS wrong_width",
        f"{is_invalid('fl_date')} AS bad_date",
        f"CASE WHEN as_text IS NULL THEN NULL {bad_number_cases} END AS bad_number",
    ]


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so the optimizer cannot inline it into every expression using it."""
    return explode(array(value))


def _parse(fields: dict[str, DataType]) -> Column:
    """Parse ``line_text`` into a struct. A ``misfit`` field, if included, is the corrupt record column."""
    schema_ddl = ", ".join(
        f"{name} {data_type.simpleString()}" for name, data_type in fields.items()
    )
    return from_csv(
        "line_text", schema_ddl, {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    )
