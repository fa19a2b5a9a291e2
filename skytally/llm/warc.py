"""Write web pages to a sharded WARC archive and read them back.

Output is byte-for-byte deterministic regardless of input order or partitioning: range boundaries are
sampled by key hash instead of by Spark's random sampling, and no header depends on the current time or
a random number. Payloads are shuffled once.

Tasks write to temporary files. Only files from task attempts that Spark accepted are renamed, and the
manifest is committed last with a single rename. Readers cannot see an archive until it has a manifest.
"""

from __future__ import annotations

import bisect
import hashlib
import io
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    length,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm.documents import utf8_bytes
from skytally.llm.storage import open_folder, qualify_path
from skytally.llm.warc_records import (
    Capture,
    Record,
    build_compressed_record,
    read_records,
)
from skytally.session import get_core_parallelism
from skytally.sources import files
from skytally.sources.scratch import ScratchFolder

MANIFEST = "manifest"

_SORT_COLUMNS = ["url", "page_id", "digest"]
_SAMPLES_PER_RANGE = 24
_MAX_RANGES = 16_384
_HEADER_BYTES = 500
_BATCH_BYTES = 8 << 20

_MANIFEST_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_WRITTEN_FILES_SCHEMA = _MANIFEST_SCHEMA.append(pa.field("temporary_name", pa.string()))
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive partitioning settings. Each key range is written by one task, which rolls over files by size."""

    file_bytes: int = 1 << 30
    range_bytes: int = 8 << 30
    min_ranges: int = 16
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), sorted by URL; return the manifest.

    Each record is its own gzip member. A file holds at most ``layout.file_bytes``, unless a single record
    is larger. Identical payloads of at least ``layout.min_revisit_bytes`` are deduplicated: pages with the
    smallest id become response records, and the rest become revisit records referring to the first of those.

    A null ``html`` is an empty payload, a null URL sorts first, and a null id ranks last when choosing the
    response. Duplicate rows each get a record with its own record id. Empty input produces an empty manifest.
    Raises ``FileExistsError`` if the folder already has a manifest; an interrupted write can be rerun.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive")
    captures = pages.select(
        "url",
        col("page_id").cast("long"),
        sha2(utf8_bytes("html"), 256).alias("digest"),
        utf8_bytes("html").alias("payload"),
    )
    with ScratchFolder(spark, "writing", parent=folder) as scratch:
        index = scratch.store(
            "index", captures.select(*_SORT_COLUMNS, length("payload").alias("n_bytes"))
        )
        bounds = _sample_range_bounds(index, layout)
        # Revisit marker rows sort immediately before the pages they apply to, which avoids a join.
        sorted_captures = (
            captures.unionByName(
                _find_revisits(index, layout, scratch), allowMissingColumns=True
            )
            .withColumn("key_range", _range_partition_id(spark, bounds))
            .repartitionById(len(bounds) + 1, "key_range")
            .sortWithinPartitions("key_range", *_SORT_COLUMNS, col("original").isNull())
        )
        uri = qualify_path(spark, folder)
        staging_dir = scratch.path.rpartition("/")[2]
        staged_files = scratch.store(
            "written",
            sorted_captures.mapInArrow(
                lambda rows: _write_files(rows, uri, staging_dir, layout),
                from_arrow_schema(_WRITTEN_FILES_SCHEMA),
            ),
        )
        manifest = staged_files.mapInArrow(
            lambda rows: _rename_files(rows, uri), from_arrow_schema(_MANIFEST_SCHEMA)
        )
        manifest.write.json(scratch / MANIFEST)
        files.move(spark, scratch / MANIFEST, f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``name``, ``n_records``, ``n_bytes``, ``sha256``, ``first_url`` and ``last_url`` for each archive file."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{folder}/{MANIFEST}", mode="FAILFAST"
    )


def read_archive(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the files in the manifest into a DataFrame with the columns of :class:`~skytally.llm.warc_records.Record`.

    Files are streamed. A digest or record count mismatch fails the job.
    """
    uri = qualify_path(spark, folder)
    manifest = read_manifest(spark, folder).select("name", "n_records")

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in _iter_rows(batches):
            for record in _read_file(uri, entry["name"], entry["n_records"]):
                buffer.append(
                    record if with_payloads else record._replace(payload=None)
                )
                buffered_bytes += record.payload_bytes + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(buffer, pa.struct(_RECORDS_SCHEMA))
                    )
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(
            pa.array(buffer, pa.struct(_RECORDS_SCHEMA))
        )

    return manifest.repartition(get_core_parallelism(spark)).mapInArrow(
        read_files, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _find_revisits(
    index: DataFrame, layout: ArchiveLayout, scratch: ScratchFolder
) -> DataFrame:
    """Return the key of each page to write as a revisit record, with the ``original`` it refers to."""
    first_page = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    )
    originals = (
        index.where(col("n_bytes") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    return (
        index.join(scratch.store("originals", originals), "digest")
        .where(~col("page_id").eqNullSafe(col("original.page_id")))
        .select(*_SORT_COLUMNS, "original")
    )


def _sort_key(url: str | None, page_id: int | None, digest: str) -> tuple:
    """Return a sort key that matches Spark's ordering, with nulls first."""
    return url is not None, url or "", page_id is not None, page_id or 0, digest


def _sample_range_bounds(index: DataFrame, layout: ArchiveLayout) -> list[tuple]:
    """Return boundary keys for at most 16,384 ranges of similar byte size, sampling about 24 keys per range."""
    record_bytes = col("n_bytes").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 1
    n_ranges = min(
        max(math.ceil(total_bytes / layout.range_bytes), layout.min_ranges), _MAX_RANGES
    )
    uniform_hash = shiftrightunsigned(xxhash64(*_SORT_COLUMNS), 11) / float(2**53)
    sample = (
        index.where(
            uniform_hash < record_bytes * (n_ranges * _SAMPLES_PER_RANGE / total_bytes)
        )
        .select(*_SORT_COLUMNS)
        .distinct()
    )
    keys = sorted(_sort_key(*row) for row in sample.collect())
    return (
        sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)})
        if keys
        else []
    )


def _range_partition_id(spark: SparkSession, bounds: list[tuple]) -> Column:
    broadcast_bounds = spark.sparkContext.broadcast(bounds)

    @arrow_udf("INT")
    def find_key_range(
        urls: pa.Array, page_ids: pa.Array, digests: pa.Array
    ) -> pa.Array:
        keys = map(
            _sort_key, urls.to_pylist(), page_ids.to_pylist(), digests.to_pylist()
        )
        return pa.array(
            [bisect.bisect_right(broadcast_bounds.value, key) for key in keys],
            pa.int32(),
        )

    return find_key_range(*_SORT_COLUMNS)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_gzip_members(
    rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[str, str | None, bytes]]:
    """Yield the file name, URL and compressed record for each page in one sorted key range."""
    file_index = file_bytes = 0
    for capture, capture_rows in itertools.groupby(
        rows, lambda row: Capture(row["url"], row["page_id"], row["digest"])
    ):
        original, occurrences = None, itertools.count()
        for row in capture_rows:
            if marker := row["original"]:
                original = Capture(marker["url"], marker["page_id"], capture.digest)
                continue
            member = build_compressed_record(
                capture, row["payload"], original, layout.date, next(occurrences)
            )
            if file_bytes and file_bytes + len(member) > layout.file_bytes:
                file_index, file_bytes = file_index + 1, 0
            file_bytes += len(member)
            yield f"pages-{row['key_range']:05d}-{file_index:05d}.warc.gz", capture.url, member


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str, staging_dir: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    folder = open_folder(uri)
    for _, rows in itertools.groupby(_iter_rows(batches), lambda row: row["key_range"]):
        for name, members in itertools.groupby(
            _iter_gzip_members(rows, layout), lambda member: member[0]
        ):
            entry = {
                "name": name,
                "temporary_name": f"{staging_dir}/{name}.{uuid.uuid4().hex}.open",
            }
            digest = hashlib.sha256()
            with folder.open_output_stream(
                entry["temporary_name"], compression=None, buffer_size=1 << 20
            ) as stream:
                for n_records, (_, url, member) in enumerate(members, 1):
                    stream.write(member)
                    digest.update(member)
                    entry.setdefault("first_url", url)
                entry |= {
                    "n_records": n_records,
                    "n_bytes": stream.tell(),
                    "last_url": url,
                }
            yield pa.RecordBatch.from_pylist(
                [entry | {"sha256": digest.hexdigest()}], _WRITTEN_FILES_SCHEMA
            )


def _rename_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Rename staged files to their final names. Idempotent, as an earlier task attempt may have renamed some."""
    folder = open_folder(uri)
    for batch in batches:
        for entry in batch.to_pylist():
            if (
                folder.get_file_info(entry["temporary_name"]).type
                != fs.FileType.NotFound
            ):
                folder.move(entry["temporary_name"], entry["name"])
            if folder.get_file_info(entry["name"]).size != entry["n_bytes"]:
                raise OSError(f"{entry['name']} is missing or incomplete")
        yield batch.select(_MANIFEST_SCHEMA.names)


def _read_file(uri: str, name: str, n_records: int) -> Iterator[Record]:
    n_read = 0
    with open_folder(uri).open_input_stream(name, compression="gzip") as stream:
        for n_read, record in enumerate(
            read_records(io.BufferedReader(stream, 1 << 20)), 1
        ):
            yield record
    if n_read != n_records:
        raise ValueError(
            f"{name} has {n_read} records, but the manifest lists {n_records}"
        )
