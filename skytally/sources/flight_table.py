"""The flights table, partitioned by year, with write verification and file-level replacement."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from skytally.session import run_concurrently
from skytally.sources import files, schemas
from skytally.sources.sorting import write_sorted
from skytally.sources.two_step import StagedCommit
from skytally.sources.year_table import YearTable

log = logging.getLogger(__name__)

SUPERSEDED_FOLDER = "_superseded"
_MERGED_FOLDER = "_merged_years"
_FINISHED = "_FINISHED"
_ONLY_MERGED = "_ONLY_MERGED"
_ROWS_PER_BLOCK = 10_000
_BLOCK_ID_SQL = f"hash(_metadata.file_name, _metadata.row_index div {_ROWS_PER_BLOCK})"


class VerificationError(RuntimeError):
    """Raised when stored data may be incomplete or does not match what was written."""


class DataFile(NamedTuple):
    year: int
    file_name: str

    @property
    def relative_path(self) -> str:
        return f"year={self.year:d}/{self.file_name}"


class FlightTable(YearTable):
    """A flights table in which each year partition gets a ``_FINISHED`` marker after verification.

    A partition created by a merge is marked ``_ONLY_MERGED``: its rows are valid, but the year is not loaded yet.
    Markers are stored in the partition folder, so overwriting the partition removes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = schemas.FLIGHTS_SCHEMA,
    ):
        super().__init__(spark, path, schema)
        self._merge = StagedCommit(spark, path, "merge", self._publish_files)

    def finished_years(self) -> set[int]:
        return self._marked_years(_FINISHED)

    def unfinished_years(self) -> set[int]:
        """Return the years whose partitions may be only partially loaded."""
        if self.is_streamed():
            return set()
        return (
            self.stored_years()
            - self.finished_years()
            - self._marked_years(_ONLY_MERGED)
        )

    def years_with_rows(self, years: Collection[int]) -> list[int]:
        """Return the subset of ``years`` with non-empty partitions."""
        return (
            sorted(year for year, n_rows in self.row_counts(years).items() if n_rows)
            if years
            else []
        )

    def read_settled(self) -> DataFrame:
        """Read the whole table, raising if an interrupted merge, compaction or load left it inconsistent."""
        self.refuse_if_unsettled()
        return self.read()

    def refuse_if_unsettled(self) -> None:
        if self._merge.pending():
            raise RuntimeError(
                f"a compaction of or a merge into {self.path} was stopped; run it again first"
            )
        if unverified := self.years_with_rows(self.unfinished_years()):
            raise VerificationError(
                f"the years {unverified} of {self.path} may be incomplete: ingest or adopt them"
            )

    def read_located(self, data_files: Collection[DataFile] | None = None) -> DataFrame:
        """Read ``data_files`` (all files by default), adding ``file_name`` and ``block`` columns.

        ``block`` is an ID shared by a small range of consecutive rows in one file. It is stable across reads.
        """
        if data_files is not None and not data_files:
            return self.read_located().filter("false")
        paths = (
            [f"{self.path}/{data_file.relative_path}" for data_file in data_files]
            if data_files
            else [self.path]
        )
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return rows.selectExpr("*", "_metadata.file_name", f"{_BLOCK_ID_SQL} AS block")

    def overwrite(self, rows: DataFrame) -> None:
        super().overwrite(rows)
        for year in self.stored_years():
            files.touch(self.spark, self._marker(year))

    def fill_years(
        self, years: Collection[int], read_year: Callable[[int], DataFrame]
    ) -> None:
        """Write unfinished year partitions concurrently and verify them.

        Each year is written directly to its partition folder, overwriting any partial output. This is faster than
        :meth:`replace_years`, which sorts rows by year and retains the old data until commit.
        """

        def write_year(year: int) -> tuple[int, int]:
            observation = Observation()
            rows = (
                read_year(year)
                .drop("year")
                .observe(observation, count("*").alias("n_rows"))
            )
            rows.write.mode("overwrite").parquet(self.year_folder(year))
            return year, observation.get["n_rows"]

        self._verify(dict(run_concurrently(self.spark, write_year, years)))

    def adopt_years(self, years: Collection[int]) -> None:
        """Mark externally written partitions as finished. The caller must ensure that they are complete."""
        if empty_years := sorted(
            year for year, n_rows in self.row_counts(years).items() if not n_rows
        ):
            raise VerificationError(f"{self.path} holds no flights of {empty_years}")
        for year in years:
            files.touch(self.spark, self._marker(year))

    def replace_files(self, data_files: Collection[DataFile], rows: DataFrame) -> None:
        """Replace ``data_files`` with ``rows``, which may belong to any year, leaving all other files untouched.

        The rows are written once to a staging folder and then moved into the table. Replaced files are archived
        under ``_superseded``, which Spark's readers ignore, until the table's owner deletes them.
        """

        def stage_files(staging_dir: str) -> None:
            self._prepared_in(staging_dir).overwrite(rows)
            files.write_lines(
                self.spark,
                f"{staging_dir}/replaced",
                (old.relative_path for old in data_files),
            )

        self._merge.run(stage_files)

    def compact_year(self, year: int, n_files: int) -> None:
        """Compact a year partition into at most ``n_files`` files sorted by date, preserving any extra columns.

        The new files are verified against the old ones and then committed as in :meth:`replace_files`.
        """
        old_files = [
            DataFile(year, name)
            for name in files.list_visible_names(self.spark, self.year_folder(year))
        ]
        rows = self.spark.read.option("mergeSchema", True).parquet(
            self.year_folder(year)
        )

        def stage_files(staging_dir: str) -> None:
            target = self._prepared_in(staging_dir).year_folder(year)
            write_sorted(rows, target, n_files, "fl_date", salt=expr(_BLOCK_ID_SQL))
            if not _same_rows(
                rows, self.spark.read.schema(rows.schema).parquet(target)
            ):
                raise VerificationError(
                    f"the compacted flights of {year} differ from those in {self.path}"
                )
            files.write_lines(
                self.spark,
                f"{staging_dir}/replaced",
                (old.relative_path for old in old_files),
            )

        self._merge.run(stage_files)
        log.info("year %d: %d files compacted and verified", year, len(old_files))

    def note_merged(self, years: Collection[int]) -> None:
        """Flag ``years`` as modified by a merge until :meth:`note_refreshed` is called for them."""
        for year in years:
            files.touch(self.spark, f"{self.path}/{_MERGED_FOLDER}/{year:d}")

    def unrefreshed_years(self) -> list[int]:
        """Return the years modified by a merge since their marts were last refreshed."""
        folder = f"{self.path}/{_MERGED_FOLDER}"
        names = files.list_visible_names(self.spark, folder)
        return sorted(
            int(name)
            for name in names
            if not files.read_lines(self.spark, f"{folder}/{name}")
        )

    def note_refreshed(self, years: Collection[int]) -> None:
        for year in set(years).intersection(self.unrefreshed_years()):
            files.write_lines(
                self.spark, f"{self.path}/{_MERGED_FOLDER}/{year:d}", ["refreshed"]
            )

    def open_for_change(self) -> None:
        super().open_for_change()
        self._merge.finish_pending()

    def _publish_files(self, staging_dir: str) -> None:
        staged = self._prepared_in(staging_dir)
        archive_dir = (
            f"{self.path}/{SUPERSEDED_FOLDER}/{staging_dir.rpartition('/_')[2]}"
        )

        def archive_file(relative_path: str) -> None:
            if files.exists(self.spark, f"{self.path}/{relative_path}"):
                files.make_folder(
                    self.spark, f"{archive_dir}/{relative_path.partition('/')[0]}"
                )
                files.move(
                    self.spark,
                    f"{self.path}/{relative_path}",
                    f"{archive_dir}/{relative_path}",
                )

        def publish_year(year: int) -> None:
            if not files.exists(self.spark, self.year_folder(year)):
                files.touch(self.spark, self._marker(year, _ONLY_MERGED))
            for name in files.list_visible_names(self.spark, staged.year_folder(year)):
                files.move(
                    self.spark,
                    f"{staged.year_folder(year)}/{name}",
                    f"{self.year_folder(year)}/{name}",
                )

        run_concurrently(self.spark, publish_year, staged.stored_years())
        run_concurrently(
            self.spark,
            archive_file,
            files.read_lines(self.spark, f"{staging_dir}/replaced"),
        )

    def _swap_in(self, rows: DataFrame, years: Collection[int]) -> dict[int, int]:
        written_counts = super()._swap_in(rows, years)
        self._verify(written_counts)
        return written_counts

    def _verify(self, written_counts: dict[int, int]) -> None:
        """Mark each year as finished if its stored row count matches ``written_counts``; raise on a mismatch."""
        stored_counts = self.row_counts(written_counts)
        for year in sorted(written_counts):
            if stored_counts[year] != written_counts[year]:
                raise VerificationError(
                    f"wrote {written_counts[year]} flights of {year}, but {stored_counts[year]} are stored"
                )
            files.touch(self.spark, self._marker(year))
            log.info(
                "year %d: %d flights stored and verified", year, stored_counts[year]
            )

    def _marked_years(self, marker: str) -> set[int]:
        return {
            year
            for year in self.stored_years()
            if files.exists(self.spark, self._marker(year, marker))
        }

    def _marker(self, year: int, marker: str = _FINISHED) -> str:
        return f"{self.year_folder(year)}/{marker}"


def _same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Compare two DataFrames by row count and checksum (the sum of row hashes), which avoids shuffling the rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = (
        xxhash64(*left.columns, *map(isnull, left.columns))
        .cast("decimal(19, 0)")
        .alias("row_hash")
    )
    signed_hashes = left.select(row_hash, lit(1).alias("sign")).union(
        right.select(row_hash, lit(-1))
    )
    return not any(
        signed_hashes.selectExpr("sum(sign)", "sum(sign * row_hash)").first()
    )
