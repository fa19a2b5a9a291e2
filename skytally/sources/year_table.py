"""Parquet tables partitioned by year and updated by overwriting whole partitions.

A table supports only one writer at a time. Any Parquet reader can read it.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_extract
from pyspark.sql.types import StructType

from skytally.session import limit_split_size
from skytally.sources import files
from skytally.sources.open_files import ROW_GROUP_BYTES, concurrent_output_writers
from skytally.sources.two_step import StagedCommit


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the columns of ``schema`` from a Parquet table, in schema order, including partition columns."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def distinct_years(rows: DataFrame) -> list[int]:
    return sorted(row.year for row in rows.select("year").distinct().collect())


class YearTable:
    """A Parquet table partitioned by its ``year`` column, which must not be null."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._rewrite = StagedCommit(spark, path, "rewrite", self._publish_years)

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``years``."""
        df = read_parquet_table(self.spark, self.path, self.schema)
        return df if years is None else df.filter(col("year").isin(*years))

    def small_splits(self) -> AbstractContextManager[None]:
        """Return a context manager that limits the session's input splits to about one of this table's row groups.

        Use this for jobs that shuffle whole rows. Before a shuffle into many partitions, each task buffers its
        entire split in memory, at over ten times its size on disk.
        """
        return limit_split_size(self.spark, ROW_GROUP_BYTES)

    def year_folder(self, year: int) -> str:
        return f"{self.path}/year={year:d}"

    def is_streamed(self) -> bool:
        """Return whether the table is a streaming file sink, whose metadata log determines which files Spark reads."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def stored_years(self) -> set[int]:
        """Return the years that have a partition directory, regardless of its contents."""
        names = files.list_visible_names(self.spark, self.path)
        return {
            int(name.removeprefix("year="))
            for name in names
            if name.startswith("year=")
        }

    def row_counts(self, years: Collection[int]) -> dict[int, int]:
        """Return the row count for each of ``years``. Only Parquet footers are read."""
        return dict.fromkeys(years, 0) | dict(
            self.read(years).groupBy("year").count().collect()
        )

    def file_sizes(self) -> DataFrame:
        """Return ``n_files`` and ``n_bytes`` for the data files of each ``year``, without reading their contents."""
        return (
            files.list_data_files(self.spark, self.path)
            .withColumn(
                "year",
                regexp_extract("path", "/year=([^/]+)/[^/]+$", 1).try_cast("int"),
            )
            .filter("year IS NOT NULL")
            .groupBy("year")
            .agg(count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. An empty table still gets a data file, to distinguish it from missing data."""
        self._write(rows, "static")
        if not self.stored_years():
            self._no_rows().write.mode("append").parquet(self.path)

    def replace_years(self, rows: DataFrame, years: Collection[int]) -> None:
        """Overwrite only the partitions for ``years`` with ``rows``, which must all belong to those years.

        Spark replaces the partition directories only after all tasks have succeeded. ``rows`` must not be read
        from this table; use :meth:`rewrite_years` in that case.
        """
        self.open_for_change()
        if years:
            self._swap_in(rows, years)

    def rewrite_years(self, rows: DataFrame, years: Collection[int]) -> None:
        """Like :meth:`replace_years`, but safe for ``rows`` derived from the table itself."""
        if self.stored_years().isdisjoint(years):
            self.replace_years(rows, years)
        else:
            self._rewrite.run(
                lambda staging_dir: self._prepared_in(staging_dir).replace_years(
                    rows, years
                )
            )

    def open_for_change(self) -> None:
        """Create the table if needed and complete any interrupted commit. Call before reading rows to rewrite."""
        self._refuse_if_streamed()
        files.make_folder(self.spark, self.path)
        self._rewrite.finish_pending()

    def empty_year(self, year: int) -> None:
        """Truncate the partition for ``year``."""
        self._no_rows().drop("year").write.mode("overwrite").parquet(
            self.year_folder(year)
        )

    def _prepared_in(self, staging_dir: str) -> YearTable:
        return YearTable(self.spark, f"{staging_dir}/rows", self.schema)

    def _publish_years(self, staging_dir: str) -> None:
        staging_table = self._prepared_in(staging_dir)
        self._swap_in(staging_table.read(), staging_table.stored_years())

    def _swap_in(self, rows: DataFrame, years: Collection[int]) -> dict[int, int]:
        """Overwrite the partitions for ``years`` and return the number of rows written to each."""
        observation = Observation()
        observed_df = rows.observe(
            observation,
            *(expr(f"count_if(year = {year:d}) AS `{year:d}`") for year in years),
        )
        self._write(observed_df, "dynamic")
        written_counts = {int(year): n_rows for year, n_rows in observation.get.items()}
        # Dynamic partition overwrite skips years with no input rows, so truncate those explicitly.
        for year, n_rows in written_counts.items():
            if not n_rows:
                self.empty_year(year)
        return written_counts

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        self._refuse_if_streamed()
        writer = (
            rows.selectExpr(*self.schema.names)
            .write.mode("overwrite")
            .partitionBy("year")
        )
        writer = writer.option("partitionOverwriteMode", overwrite_mode).option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        with concurrent_output_writers(rows.sparkSession):
            writer.parquet(self.path)

    def _refuse_if_streamed(self) -> None:
        if self.is_streamed():
            raise RuntimeError(
                f"{self.path} is written by a stream, whose readers would not see this change"
            )

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs)
