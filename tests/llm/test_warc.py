"""Tests for WARC archives. All pages are synthetic, and one file is intentionally corrupted."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException

from skytally.llm import warc
from skytally.llm.warc import ArchiveLayout, read_archive, write_archive
from skytally.llm.warc_records import read_records
from skytally.sources import files
from tests.llm.corpora import to_multiset, make_text, with_conflicting_columns

LAYOUT = ArchiveLayout(file_bytes=3000, min_ranges=4)
DUPLICATED_HTML = "<p>" + "é" * 47 + "</>"
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id * 37 % 100}", make_text(60, page_id))
        for page_id in range(60)
    ),
    *(
        (page_id, f"http://example.net/{-page_id}", DUPLICATED_HTML)
        for page_id in (103, 101, 102)
    ),
    *[
        (101, "http://example.net/again", DUPLICATED_HTML),
        (None, "http://example.net/unnamed", DUPLICATED_HTML),
    ],
    *[(104, "http://example.net/twice", DUPLICATED_HTML)] * 2,
    *(
        (page_id, "http://example.com/short", DUPLICATED_HTML[1:])
        for page_id in (110, 111)
    ),
    (120, None, None),
    (121, "", ""),
    (
        122,
        "http://example.com/a b\r\nWARC-Type: ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (123, "http://example.com/long", make_text(300_000, "long")),
]


def pages(spark, rows=PAGES):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING").coalesce(
            2
        )
    )


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "an archivé"
    write_archive(pages(spark), str(archive_dir), LAYOUT)
    return archive_dir


def test_pages_round_trip_and_duplicates_refer_to_smallest_id(spark, archive):
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        stored = (
            ("revisit", 101, None)
            if html == DUPLICATED_HTML and page_id != 101
            else ("response", None, payload)
        )
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), stored
        ] += 1
    records = read_archive(spark, str(archive)).selectExpr(
        "*", "struct(record_type, refers_to, payload) AS stored"
    )
    assert (
        to_multiset(records, "page_id", "payload_bytes", "payload_digest", "stored")
        == expected
    )
    assert set(to_multiset(records, "record_id").values()) == {1}
    assert (
        records.filter("page_id = 122").first().url
        == "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%BC"
    )


def test_files_are_sorted_rolled_by_size_and_match_manifest(spark, archive):
    manifest = warc.read_manifest(spark, str(archive)).orderBy("name").collect()
    urls = []
    assert sorted(path.name for path in archive.iterdir()) == [
        warc.MANIFEST,
        *(entry.name for entry in manifest),
    ]
    assert (
        1
        < len({entry.name[:11] for entry in manifest})
        <= LAYOUT.min_ranges
        < len(manifest)
    )
    for entry, data in zip(manifest, read_warc_files(archive).values()):
        assert (entry.n_bytes, entry.sha256) == (
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        assert len(data) <= LAYOUT.file_bytes or entry.n_records == 1
        assert zlib.decompressobj(31).decompress(data).count(b"WARC-Record-ID") == 1
        with gzip.open(archive / entry.name) as stream:
            urls += [record.url or "" for record in read_records(stream)]
    assert urls == sorted(urls)


def test_output_is_byte_identical_after_repartitioning_and_task_retries(
    spark, archive, tmp_path, monkeypatch
):
    def fail_first_attempt(func):
        def wrapper(*args):
            results = func(*args)
            if TaskContext.get().attemptNumber() == 0:
                list(itertools.islice(results, 1))
                raise OSError("lost on purpose")
            yield from results

        return wrapper

    for step in ("_write_files", "_rename_files"):
        monkeypatch.setattr(warc, step, fail_first_attempt(getattr(warc, step)))
    write_archive(pages(spark, PAGES[::-1]).repartition(5), str(tmp_path), LAYOUT)
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    assert len(list(tmp_path.iterdir())) == len(read_warc_files(archive)) + 1


def test_archive_is_committed_only_when_manifest_exists(
    spark, archive, tmp_path, monkeypatch
):
    def fail_move(*args):
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(files, "move", fail_move)
        write_archive(pages(spark), str(tmp_path), LAYOUT)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))
    write_archive(pages(spark), str(tmp_path), LAYOUT)
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    with pytest.raises(FileExistsError):
        write_archive(pages(spark), str(tmp_path), LAYOUT)


def test_read_fails_on_corrupt_record(spark, tmp_path):
    write_archive(pages(spark, [(1, "http://example.org/", "sound")]), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"sound", b"wrong"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(pages(spark, []), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []
