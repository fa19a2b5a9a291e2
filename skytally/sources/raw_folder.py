"""Readers for a raw folder of ``YYYY.csv`` files, nested at any depth and possibly several per year."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from skytally.sources import csv_format, files
from skytally.sources.scratch import ScratchFolder


def _relative_path(spark: SparkSession, raw_dir: str, uri_col: str) -> Column:
    """Convert the file URI in ``uri_col`` to a URL-decoded path relative to ``raw_dir``."""
    prefix = rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{files.depth(spark, raw_dir)}}}/"
    # A plus sign is literal in a path, but url_decode would turn it into a space.
    return url_decode(
        replace(regexp_replace(uri_col, prefix, ""), lit("+"), lit("%2B"))
    )


class RawFolder:
    """A reader that parses the year files under ``path`` into typed flight records.

    Each file's first line is always skipped, as are blank lines. Fields are mapped by position, invalid values
    become null, and ``year`` comes from the file name. Large files are split across tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def bytes_per_year(self) -> dict[int, int]:
        """Return the total file size in bytes for each year that has files."""
        listing = files.list_data_files(
            self.spark, self.path, csv_format.YEAR_FILE_GLOB
        )
        return dict(
            listing.groupBy(csv_format.file_year("path")).sum("length").collect()
        )

    def read_year(self, year: int) -> DataFrame:
        lines = self.spark.read.text(
            self.path, recursiveFileLookup=True, pathGlobFilter=f"{year:04d}.csv"
        )
        return csv_format.parse_flights(_filter_data_lines(lines)).withColumn(
            "year", lit(year)
        )

    def stream_years(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream flights from year files as they arrive, including the source ``file_path``."""
        reader = self.spark.readStream.options(
            maxFileAge="36500d", recursiveFileLookup=True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        lines = reader.text(self.path, pathGlobFilter=csv_format.YEAR_FILE_GLOB)
        records = _filter_data_lines(
            lines, "int(left(_metadata.file_name, 4)) AS year", "_metadata.file_path"
        )
        flights = csv_format.parse_flights(records, "year", "file_path")
        return flights.withColumn(
            "file_path", _relative_path(self.spark, self.path, "file_path")
        )


def _filter_data_lines(lines: DataFrame, *metadata_exprs: str) -> DataFrame:
    """Drop blank lines and each file's first line, returning ``line_text`` and the SQL ``metadata_exprs``.

    Spark's ``header`` option drops the first non-empty line, and the text source has no line numbers. Instead,
    each task drops the first line it reads from a file's first split, which needs no shuffle and works in streaming.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_file_id = 0
        for batch in batches:
            file_ids = np.append(previous_file_id, batch["opened_file"])
            yield batch.drop_columns("opened_file").filter(
                (file_ids[1:] == 0) | (file_ids[1:] == file_ids[:-1])
            )
            previous_file_id = file_ids[-1]

    file_id_expr = "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opened_file"
    with_file_id = lines.selectExpr("value AS line_text", *metadata_exprs, file_id_expr)
    without_headers = with_file_id.mapInArrow(
        drop_headers, with_file_id.drop("opened_file").schema
    )
    return without_headers.filter(~csv_format.is_blank("line_text"))


def read_lines(raw_dir: str, scratch: ScratchFolder) -> DataFrame:
    """Read every line of the year files as ``file_path``, ``line_no`` and ``line_text``.

    Lines are materialized in ``scratch`` with their position in their input split, then offset by the line
    count of the file's preceding splits, so no file has to be sorted or processed by a single task.
    """
    spark = scratch.spark
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=csv_format.YEAR_FILE_GLOB
    )
    lines = scratch.store(
        "lines",
        reader.text(raw_dir).select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        ),
    )
    n_preceding_lines = F.sum("n_lines").over(
        Window.partitionBy("uri").orderBy("split")
    ) - col("n_lines")
    splits = (
        lines.groupBy("uri", "split")
        .agg(count("*").alias("n_lines"), F.min("position").alias("first_position"))
        .select(
            "uri",
            "split",
            _relative_path(spark, raw_dir, "uri").alias("file_path"),
            (n_preceding_lines + 1 - col("first_position")).alias("shift"),
        )
    )
    return lines.join(scratch.store("splits", splits), ["uri", "split"]).select(
        "file_path", (col("position") + col("shift")).alias("line_no"), "line_text"
    )
