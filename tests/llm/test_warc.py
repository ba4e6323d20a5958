"""Tests for WARC round trips, file format and range reads. All pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyarrow.fs import FileSystem
from pyspark.errors import PythonException

from shelfcast.llm.queries import archived_pages
from shelfcast.llm.task_files import resolve_arrow_uri
from shelfcast.llm.warc import WarcArchive, coalesce_ranges
from shelfcast.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

BODIES = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\n\r\n",
    *["<p>same</p>"] * 60,
    *(generate_text(n, 200) for n in range(30)),
]
PAGES = [(n, f"http://example.com/{n}", body) for n, body in enumerate(BODIES)]
PAGES += [
    (None, None, "<p>same</p>"),
    (None, "", "no id"),
    (-1, "http://example.com/é \r\nX: y", "z"),
    PAGES[-1],
]


def pages(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    )


def expected_records(min_revisit_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        max_id = max(
            (
                n
                for n, _, body in PAGES
                if (body or "") == (html or "") and n is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", max_id)
            if page_id != max_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = f"{tmp_path_factory.mktemp('warc')}/a b"
    return WarcArchive.write(
        pages(spark, PAGES), archive_dir, min_revisit_bytes=1, max_file_bytes=20_000
    )


def test_job_returns_record_metadata_for_every_page(spark, tmp_path):
    pages(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(archived_pages(spark, tmp_path), expected_records(0))


def test_payloads_below_min_size_are_not_written_as_revisits(archive):
    records_df = archive.read_records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(records_df, expected_records(1))


def test_pages_round_trip_even_when_referenced_response_is_not_selected(archive):
    assert_same_rows(
        archive.read_pages(),
        [(page_id, url, html or "") for page_id, url, html in PAGES],
    )
    assert_same_rows(
        archive.read_pages(archive.index.filter("page_id IN (10, 80)")),
        [PAGES[10], PAGES[80]],
    )


def test_files_parse_sequentially_as_warc_records_with_valid_references(archive):
    headers = []
    for path in Path(archive.folder, "records").iterdir():
        with gzip.open(path) as file:
            while version := file.readline():
                headers.append(
                    dict(
                        line.decode().strip().split(": ")
                        for line in iter(file.readline, b"\r\n")
                    )
                )
                file.read(int(headers[-1]["Content-Length"]))
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    record_types = [header["WARC-Type"] for header in headers]
    assert len(record_types) - len(PAGES) == record_types.count("warcinfo") > 1
    digests = {
        h["WARC-Record-ID"]: h["WARC-Payload-Digest"]
        for h in headers
        if h["WARC-Type"] == "response"
    }
    assert all(
        digests[h["WARC-Refers-To"]] == h["WARC-Payload-Digest"]
        for h in headers
        if "WARC-Profile" in h
    )


def test_corrupt_record_raises_only_when_selected(spark, tmp_path):
    archive = WarcArchive.write(pages(spark, PAGES[70:80]), str(tmp_path))
    entry = archive.index.filter("page_id = 75").first()
    with open(tmp_path / "records" / entry.file, "r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"damage")
    (tmp_path / "records" / "pages-of-a-lost-task.warc.gz").write_bytes(b"half a file")
    assert (
        len(archive.read_records(archive.index.filter("page_id != 75")).collect()) == 9
    )
    with pytest.raises(PythonException):
        archive.read_records().collect()


def test_coalesce_ranges_merges_nearby_records_up_to_max_range():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 50, 60, 70, 80, 90)
    ]
    offsets = [
        [entry["offset"] for entry in group]
        for group in coalesce_ranges(entries, max_gap=5, max_range=40)
    ]
    assert offsets == [[0, 10, 25], [50, 60, 70, 80], [90]]


@pytest.mark.parametrize(
    ("bucket", "kind"),
    [
        ("s3a://crawl", "s3"),
        ("gs://crawl", "gcs"),
        ("abfss://crawl@example.dfs.core.windows.net", "abfs"),
        ("wasbs://crawl@example.blob.core.windows.net", "abfs"),
    ],
)
def test_spark_object_store_uris_resolve_to_arrow_file_systems(
    spark, session_setting, monkeypatch, bucket, kind
):
    # The buckets and endpoint are placeholders; no requests are sent to them.
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    session_setting("fs.s3a.endpoint", "https://store.example.com")
    session_setting("fs.s3a.bucket.crawl.endpoint.region", "eu-west-1")
    uri = resolve_arrow_uri(spark, f"{bucket}/a b?/records")
    file_system, path = FileSystem.from_uri(uri)
    assert (file_system.type_name, path) == (kind, "crawl/a b?/records")
    assert kind != "s3" or (
        file_system.region == "eu-west-1"
        and "endpoint_override=store.example.com" in uri
    )


def test_unsupported_file_system_fails_fast(spark):
    with pytest.raises(
        ValueError, match="Tasks cannot open swift://crawl/march/records"
    ):
        WarcArchive.write(pages(spark, PAGES), "swift://crawl/march")
    with pytest.raises(ValueError, match="Tasks cannot open"):
        WarcArchive(spark, "swift://crawl/march").read_records()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert_same_rows(
        WarcArchive.write(pages(spark, []), str(tmp_path)).read_records(), []
    )
