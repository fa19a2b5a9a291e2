"""File metadata operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.exists(jvm_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified ``path``, counted from the file system root."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).depth()


def validate_no_overlap(spark: SparkSession, *folders: str) -> None:
    """Raise if any folder equals or contains another, since overwriting it would also delete the other."""
    resolved = (hadoop_path(spark, folder) for folder in folders)
    prefixes = [
        filesystem.makeQualified(jvm_path).toString().rstrip("/") + "/"
        for filesystem, jvm_path in resolved
    ]
    for outer, inner in permutations(prefixes, 2):
        if inner.startswith(outer):
            raise ValueError(f"the folders {outer} and {inner} overlap")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    filesystem, jvm_path = hadoop_path(spark, folder)
    if not filesystem.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(jvm_path)
    )


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Like :func:`list_child_names`, but exclude the marker files and hidden folders that Spark's readers skip."""
    return [
        name
        for name in list_child_names(spark, folder)
        if not name.startswith(("_", "."))
    ]


def total_bytes(spark: SparkSession, folder: str) -> int:
    filesystem, jvm_path = hadoop_path(spark, folder)
    return filesystem.getContentSummary(jvm_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not already exist."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.mkdirs(jvm_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.create(jvm_path).close()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a small text file, such as a list of file names."""
    filesystem, jvm_path = hadoop_path(spark, path)
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").write(
        filesystem, jvm_path, "\n".join(lines).encode()
    )


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read a small text file written by :func:`write_lines`."""
    filesystem, jvm_path = hadoop_path(spark, path)
    with closing(filesystem.open(jvm_path)) as stream:
        return stream.readAllBytes().decode().splitlines()


def move(spark: SparkSession, source: str, target: str, replace: bool = False) -> None:
    """Rename a file within one file system. An existing target is an error unless ``replace`` is set."""
    filesystem, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    modes = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(modes, 1)
    options[0] = modes.OVERWRITE if replace else modes.NONE
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
        filesystem, source_path, target_path, options
    )


def list_data_files(
    spark: SparkSession, folder: str, name_glob: str = "*"
) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the data files in ``folder`` without reading their content."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_glob
    )
    return reader.load(folder).select("path", "length")
