import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from playtally.llm import capture_index, queries, queries_sql, warc
from tests.llm.corpora import assert_matches_sql, make_dataframe, prose, normalize_rows

SCHEMA = "page_id long, url string, html string"
SHARED_HTML = "<p>" + "é" * 47 + "</p"
PAGES = [
    (5, "http://www.example.com/a?y=2&x=1", SHARED_HTML, 2),
    (2, "https://example.com/a?x=1&y=2#top", SHARED_HTML, None),
    (7, "http://blog.example.com/ä b\r\nWARC-Type: x", SHARED_HTML, 2),
    (None, "http://example.community/", SHARED_HTML, None),
    (8, None, SHARED_HTML[:-1], None),
    (9, "", SHARED_HTML[:-1], None),
    (10, "http://other.org/" + "long/" * 200, None, None),
    (11, "not a url", "a\r\n\r\nWARC/1.1\r\n\r\n", None),
    (11, "not a url", "a\r\n\r\nWARC/1.1\r\n\r\n", None),
    (12, "http://other.org/", prose(100_000, 1), None),
    *((100 + i, "http://busy.org/", f"page {i}", None) for i in range(40)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive") / "with a blank")
    warc.write_archive(
        make_dataframe(spark, PAGES, SCHEMA),
        archive_dir,
        file_bytes=3000,
        block_lines=4,
    )
    return archive_dir


def lookup_page_ids(spark, archive, urls, **options):
    matches_df = warc.read_archive(
        make_dataframe(spark, [(url,) for url in urls], "url string"),
        archive,
        **options,
    )
    return sorted(row.page_id for row in matches_df.collect())


def test_edge_case_rows_round_trip(spark, archive):
    actual_rows = (
        warc.read_archive(make_dataframe(spark, PAGES, SCHEMA), archive)
        .drop("url")
        .collect()
    )
    payloads = (
        (page_id, original_id, (html or "").encode())
        for page_id, _, html, original_id in PAGES
    )
    assert normalize_rows(actual_rows) == normalize_rows(
        (
            page_id,
            "revisit" if original_id else "response",
            original_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            data,
        )
        for page_id, original_id, data in payloads
    )


def test_lookup_by_url_and_domain(spark, archive):
    assert lookup_page_ids(
        spark,
        archive,
        ["EXAMPLE.com:80/a?x=1&y=2", "http://example.com/b", "zzz.zz", "a.aa"],
    ) == [2, 5]
    assert lookup_page_ids(
        spark, archive, ["example.com", "blog.example.com"], whole_domain=True
    ) == [2, 5, 7]


def test_writes_standard_warc_and_sorted_cdxj(archive):
    records = []
    for file in Path(archive, "warc").glob("*.warc.gz"):
        with gzip.open(file) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                headers = dict(
                    line.decode()[:-2].split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                assert stream.read(int(headers["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
                records.append(headers)
    record_types = [record["WARC-Type"] for record in records]
    assert (record_types.count("response"), record_types.count("revisit")) == (
        len(PAGES) - 2,
        2,
    ) and record_types.count("warcinfo") > 3
    page_ids = {
        record["WARC-Record-ID"]: record.get("WARC-Page-ID") for record in records
    }
    assert [
        page_ids[record["WARC-Refers-To"]]
        for record in records
        if record["WARC-Type"] == "revisit"
    ] == ["2", "2"]

    shards = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in Path(archive, "index/blocks").iterdir()
    ]
    assert sum(map(len, shards)) == len(PAGES) and all(
        lines == sorted(lines) for lines in shards
    )


def test_url_key_canonicalizes_and_truncates():
    assert (
        capture_index.url_key("http://me@www.Example.com:8080/A?y=2&x=1#top")
        == "com,example)/a?x=1&y=2"
    )
    assert capture_index.url_key(None) == ")/"
    assert (
        len(capture_index.url_key("http://a.org/" + "é" * 999))
        == capture_index.MAX_KEY_LENGTH
    )


def test_task_retry_does_not_duplicate_captures(spark, tmp_path, monkeypatch):
    original_url_key = warc.url_key

    def fail_once(url):
        if url == "http://other.org/" and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")
        return original_url_key(url)

    # Override __module__ so the function is pickled by value and workers don't need to import this file.
    fail_once.__module__ = "__main__"
    monkeypatch.setattr(warc, "url_key", fail_once)
    pages_df = make_dataframe(spark, PAGES, SCHEMA)
    warc.write_archive(pages_df, str(tmp_path))
    assert warc.read_archive(pages_df, str(tmp_path)).count() == len(PAGES)


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    pages_df = make_dataframe(spark, PAGES[:1], SCHEMA)
    warc.write_archive(pages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path))
    # Corrupt the WARC file by zeroing its last 40 bytes.
    (file,) = (tmp_path / "warc").iterdir()
    file.write_bytes(file.read_bytes()[:-40] + bytes(40))
    with pytest.raises(PythonException, match="CorruptRecordError"):
        warc.read_archive(pages_df, str(tmp_path)).collect()


def test_empty_archive_returns_no_matches(spark, tmp_path):
    warc.write_archive(make_dataframe(spark, [], SCHEMA), str(tmp_path))
    assert lookup_page_ids(spark, str(tmp_path), ["http://example.com/"]) == []


def test_archived_pages_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.archived_pages(spark, medium_dir),
        medium_dir,
        queries_sql.ARCHIVED_PAGES,
    )
