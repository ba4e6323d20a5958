"""Indexed WARC archives that support reading selected records by byte range.

Writing produces the archive files and a Parquet index with the file, offset, length, URL and digest
of every record. Reading takes any subset of index rows, sorts them, and coalesces nearby records
into a single range read.

Executors open the files through pyarrow, so the folder must be on a shared file system it supports:
a mounted volume, HDFS, S3, GCS or Azure. Paths use the same format as in Spark (see `task_files`).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.tables import (
    join_to_duplicates,
    store,
    whole_text,
    with_group_extreme,
)
from shelfcast.llm.task_files import resolve_arrow_uri
from shelfcast.llm.warc_records import (
    base32,
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
)
from shelfcast.llm.workers import prepare_workers

INDEX_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_digest string, refers_to bigint, "
    "file string, offset bigint, length bigint"
)
RECORD_SCHEMA = (
    "page_id bigint, target_uri string, record_type string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, payload binary"
)

MAX_FILE_BYTES = 1 << 30
MAX_FILE_RECORDS = 100_000
PAGE_BATCH_SIZE = 256

# Reading through a gap of this size is cheaper than a new request. Each range is loaded fully into memory.
MAX_GAP_BYTES = 64 << 10
MAX_RANGE_BYTES = 4 << 20
BYTES_PER_TASK = 64 << 20

Entry = dict[str, Any]


@dataclass(frozen=True)
class WarcArchive:
    """A folder with archive files in ``records/`` and their index in ``index/``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        max_file_bytes: int = MAX_FILE_BYTES,
    ) -> "WarcArchive":
        """Write one record for each row of `page_id`, `url` and `html` to a new archive.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets a
        response record and the others get revisit records. Rows tied for that id are all responses, and
        null ids sort lowest. A null `html` becomes an empty payload, and a null `url` becomes
        ``about:blank``. All other columns are ignored. A page is never split across records, even if
        it exceeds `max_file_bytes`. Empty input produces an empty index.

        Each task attempt writes its own files, and the index references only committed attempts.
        Losing an executor can therefore leave an orphaned file, but never an incorrect record.
        """
        spark = pages.sparkSession
        records_uri = resolve_arrow_uri(spark, f"{folder}/records")
        prepare_workers(spark)
        date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            remaining_pages = _iter_rows(batches)
            for first_page in remaining_pages:
                entries = _write_file(
                    chain([first_page], remaining_pages),
                    records_uri,
                    date,
                    max_file_bytes,
                )
                yield pa.RecordBatch.from_pylist(entries, schema)

        index = _assign_record_types(pages, min_revisit_bytes).mapInArrow(
            write_files, INDEX_SCHEMA
        )
        index.write.parquet(f"{folder}/index")
        return cls(spark, folder)

    @property
    def index(self) -> DataFrame:
        """The archive index, with one row per page record. Filter or join it to select records to read."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read_records(self, selected: DataFrame | None = None) -> DataFrame:
        """Read the records for the `selected` index rows (default: all), without resolving revisits.

        A revisit record has the size and digest of the full payload, but a null `payload`. Fails if a
        record is corrupt.
        """
        records_uri = resolve_arrow_uri(self.spark, f"{self.folder}/records")
        prepare_workers(self.spark)
        locations = (self.index if selected is None else selected).select(
            "file", "offset", "length", "payload_digest"
        )
        n_bytes = locations.select(F.sum("length")).first()[0] or 0
        min_parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(n_bytes / MAX_RANGE_BYTES),
        )
        n_tasks = max(math.ceil(n_bytes / BYTES_PER_TASK), min_parallelism, 1)
        schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, path = FileSystem.from_uri(records_uri)
            for file_name, entries in groupby(_iter_rows(batches), itemgetter("file")):
                with file_system.open_input_file(f"{path}/{file_name}") as file:
                    for range_entries in coalesce_ranges(entries):
                        yield pa.RecordBatch.from_pylist(
                            _read_range(file, range_entries), schema
                        )

        sorted_locations = locations.repartitionByRange(
            n_tasks, "file", "offset"
        ).sortWithinPartitions("file", "offset")
        return sorted_locations.mapInArrow(read_ranges, RECORD_SCHEMA)

    def read_pages(self, selected: DataFrame | None = None) -> DataFrame:
        """Return `page_id`, `url` and `html` for the `selected` index rows, reading each distinct payload once."""
        selected = self.index if selected is None else selected
        responses = self.index.where("record_type = 'response'").dropDuplicates(
            ["payload_digest"]
        )
        required_responses = responses.join(
            selected.select("payload_digest").distinct(), "payload_digest"
        )
        payloads = self.read_records(store(required_responses)).selectExpr(
            "payload_digest", "string(payload) AS html"
        )
        pages = selected.select("page_id", "url", "payload_digest")
        # Use a sort-merge join: Spark estimates the payloads' size from the small index and might broadcast them.
        return join_to_duplicates(pages, payloads.hint("merge"), "payload_digest").drop(
            "payload_digest"
        )


def coalesce_ranges(
    entries: Iterable[Entry],
    max_gap: int = MAX_GAP_BYTES,
    max_range: int = MAX_RANGE_BYTES,
) -> Iterator[list[Entry]]:
    """Group one file's sorted index entries into byte ranges that can each be fetched in a single read."""
    range_entries: list[Entry] = []
    for entry in entries:
        if range_entries and (
            entry["offset"] - _end_offset(range_entries[-1]) > max_gap
            or _end_offset(entry) - range_entries[0]["offset"] > max_range
        ):
            yield range_entries
            range_entries = []
        range_entries.append(entry)
    if range_entries:
        yield range_entries


def _assign_record_types(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Classify each page as a response or a revisit, and set revisit payloads to null."""
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        whole_text("html").cast("binary").alias("payload"),
    )
    hashed = payloads.withColumn(
        "sha1", F.coalesce(F.unhex(F.sha1("payload")), F.lit(b""))
    )
    with_last_id = with_group_extreme(
        hashed, "last_id", F.max, F.col("page_id"), ["sha1"], "page_id"
    )
    is_revisit = f"length(payload) >= {min_revisit_bytes} AND NOT page_id <=> last_id"
    return with_last_id.selectExpr(
        "page_id",
        "url",
        "sha1",
        "length(payload) AS payload_bytes",
        f"if({is_revisit}, 'revisit', 'response') AS record_type",
        f"if({is_revisit}, last_id, NULL) AS refers_to",
        f"if({is_revisit}, NULL, payload) AS payload",
    )


def _write_file(
    pages: Iterator[Entry], folder_uri: str, date: str, max_bytes: int
) -> list[Entry]:
    """Write pages to a new file until it reaches the size or record limit, and return their index entries."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    file_name = f"pages-{uuid4().hex}.warc.gz"
    entries = []
    with file_system.open_output_stream(
        f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
    ) as file:
        offset = file.write(build_warcinfo_record(file_name, date))
        for page in pages:
            page["payload_digest"] = base32(page["sha1"])
            length = file.write(build_page_record(page, date))
            entries.append(
                page
                | {
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                    "payload": None,
                }
            )
            offset += length
            if offset >= max_bytes or len(entries) >= MAX_FILE_RECORDS:
                break
    return entries


def _read_range(file: pa.NativeFile, entries: list[Entry]) -> list[Entry]:
    start = entries[0]["offset"]
    content = file.read_at(_end_offset(entries[-1]) - start, start)
    return [
        parse_page_record(
            content[entry["offset"] - start : _end_offset(entry) - start],
            entry["payload_digest"],
        )
        for entry in entries
    ]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
    for batch in batches:
        for start in range(0, len(batch), PAGE_BATCH_SIZE):
            yield from batch.slice(start, PAGE_BATCH_SIZE).to_pylist()


def _end_offset(entry: Entry) -> int:
    return entry["offset"] + entry["length"]
