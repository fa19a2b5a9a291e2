"""Source files archived in a table with one row per line (``file_path``, ``line_no``, ``line_text``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from skytally.sources import csv_format, files
from skytally.sources.raw_folder import RawFolder
from skytally.sources.scratch import ScratchFolder, broadcast_if_small, materialize

LINES_PER_CHUNK = 1_000_000


def filter_year_file_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines of files named ``YYYY.csv`` and add the ``year`` from the file name."""
    return lines.withColumn("year", csv_format.file_year("file_path")).filter(
        col("year").isNotNull()
    )


def is_record() -> Column:
    """Return a predicate matching flight records: lines that are neither the header nor blank."""
    return (col("line_no") != 1) & ~csv_format.is_blank("line_text")


def _file_id() -> Column:
    return xxhash64("file_path").alias("file")


class StagedFiles(RawFolder):
    """Archived year files staged as CSV in a scratch folder and exposed as a raw folder.

    Lines are written without a shuffle, and the part files are read in place from ``year=2013/part-*``, or from
    ``year=2013/file=<hash>/part-*`` with ``by_file`` (required for streaming). Archived paths are hashed because
    they may contain arbitrary characters. Headers are blanked out, so line order does not matter.
    """

    def __init__(
        self,
        lines: DataFrame,
        by_file: bool = False,
        lines_per_piece: int = LINES_PER_CHUNK,
    ):
        self._lines = lines
        self._folder = ScratchFolder(lines.sparkSession, "staged-csv")
        super().__init__(lines.sparkSession, self._folder.path)
        partition_cols = ["year", "file"] if by_file else ["year"]
        staged = filter_year_file_lines(lines).select("*", _file_id())
        staged = staged.select(
            *partition_cols, when(is_record(), col("line_text")).otherwise("")
        )
        staged.write.mode("append").option(
            "maxRecordsPerFile", lines_per_piece
        ).partitionBy(*partition_cols).text(self.path)

    def __enter__(self) -> StagedFiles:
        return self

    def __exit__(self, exc_type, *exc_details) -> None:
        """Delete the staged files on success; keep them for debugging if an exception was raised."""
        if exc_type is None:
            self._folder.remove()

    def n_files(self) -> int:
        return files.list_data_files(self.spark, self.path).count()

    def bytes_per_year(self) -> dict[int, int]:
        years = (
            int(name.removeprefix("year="))
            for name in files.list_visible_names(self.spark, self.path)
        )
        return {
            year: files.total_bytes(self.spark, self._folder / f"year={year:d}")
            for year in years
        }

    def read_year(self, year: int) -> DataFrame:
        lines = self.spark.read.text(self._folder / f"year={year:d}")
        return _parse_staged_flights(lines).withColumn("year", lit(year))

    def stream_years(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the staged flights with their original ``file_path`` from the archive."""
        reader = self.spark.readStream.schema("value STRING, year INT, file BIGINT")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        paths = materialize(
            self._lines.select(_file_id(), "file_path").distinct(), "archived-paths"
        )
        return (
            _parse_staged_flights(reader.text(self.path), "year", "file")
            .join(broadcast_if_small(paths), "file")
            .drop("file")
        )

    def clear(self, year: int) -> None:
        """Delete one year's staged files to free up space."""
        self._folder.remove(f"year={year:d}")


def _parse_staged_flights(staged: DataFrame, *passthrough_cols: str) -> DataFrame:
    records = staged.filter(~csv_format.is_blank("value")).withColumnRenamed(
        "value", "line_text"
    )
    return csv_format.parse_flights(records, *passthrough_cols)
