"""Commit results atomically so jobs can be safely interrupted, retried or replayed.

Each write goes to a new numbered subfolder, called a part, and is committed once its marker file
exists. Readers therefore never see partial writes. Nothing is overwritten or deleted; cleanup of
old parts is left to the storage retention policy. Each folder supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.workspace import (
    list_dirs,
    list_non_empty_files,
    read_text,
    create_scratch_dir,
    write_text,
)

MARKER_FILE = "_finished.json"
MARKER_PATH = re.compile(
    r"(?P<path>.*/part=(?P<number>[0-9]+)-(?P<label>\w+)-\w+)/[^/]+"
)


class NoCommittedWriteError(FileNotFoundError):
    """Raised when a folder has no committed writes."""


@dataclass(frozen=True, order=True)
class Part:
    """A committed write. The label identifies its contents, e.g. a streaming batch ID."""

    number: int
    label: str
    path: str


class PartFolder:
    """An append-only folder of parts in any format."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def parts(self, label: str = "*") -> list[Part]:
        """Return the committed parts, oldest first, optionally filtered by label."""
        markers = list_non_empty_files(
            self.spark, f"{self.folder}/part=*-{label}-*/{MARKER_FILE}"
        )
        matches = filter(None, map(MARKER_PATH.fullmatch, markers))
        return sorted(
            Part(int(match["number"]), match["label"], match["path"])
            for match in matches
        )

    def newest(self) -> Part:
        """Return the latest committed part."""
        parts = self.parts()
        if not parts:
            raise NoCommittedWriteError(self.folder)
        return parts[-1]

    def add(
        self, write_part: Callable[[str], dict | None], note: dict, label: str = "all"
    ) -> Part:
        """Call `write_part` with a new part's path, then commit the part with `note` as its metadata.

        Any dict returned by `write_part` is merged into the metadata.
        """
        if not re.fullmatch(r"\w+", label, re.ASCII):
            raise ValueError(
                f"A label is made of letters, digits and underscores: {label!r}"
            )
        number = max((part.number for part in self.parts()), default=0) + 1
        path = f"{self.folder}/part={number:06d}-{label}-{uuid4().hex[:8]}"
        write_metadata = write_part(path) or {}
        write_text(
            self.spark, f"{path}/{MARKER_FILE}", json.dumps({**note, **write_metadata})
        )
        return Part(number, label, path)

    def note(self, part: Part) -> dict:
        """Return a part's commit metadata."""
        return json.loads(read_text(self.spark, f"{part.path}/{MARKER_FILE}"))


class StoredTable(PartFolder):
    """A Parquet table whose parts are either full versions (`read_newest`) or appended batches (`read`)."""

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), label: str = "all"
    ) -> DataFrame:
        """Write `df` as a new part and return a DataFrame backed by the written files."""
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        part = self.add(writer.parquet, df.schema.jsonValue(), label)
        return self.read_folders([part.path], df.schema)

    def read(
        self, parts: Sequence[Part] | None = None, folder_glob: str | None = None
    ) -> DataFrame:
        """Read the given parts, or all committed parts by default.

        If `folder_glob` is set, only the matching subfolders of each part are listed and read.
        """
        parts = self.parts() if parts is None else parts
        if not parts:
            raise NoCommittedWriteError(self.folder)
        paths = [part.path for part in parts]
        if folder_glob:
            paths = [
                subfolder
                for path in paths
                for subfolder in list_dirs(self.spark, f"{path}/{folder_glob}")
            ]
        return self.read_folders(paths, StructType.fromJson(self.note(parts[-1])))

    def last_number(self, column: str) -> int:
        """Return the maximum of a column that increases across parts, or 0 if the table is empty."""
        max_values = (
            self.read([part]).selectExpr(f"max(`{column}`)").first()[0]
            for part in self.parts()[::-1]
        )
        return next((value for value in max_values if value is not None), 0)

    def read_newest(self) -> DataFrame:
        """Read the latest committed part."""
        return self.read([self.newest()])

    def read_folders(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given part folders, or subfolders of parts, using `schema`."""
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        df = reader.parquet(*paths)
        return df.selectExpr(*(f"`{name}`" for name in schema.names))


class Outputs:
    """A job's output folder. Defaults to a scratch folder that lasts until the application ends."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else create_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return the named output as a `StoredTable`."""
        return StoredTable(self.spark, self.path(name))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as a new version of the named table and return a DataFrame backed by the written files."""
        return self.table(name).write(df, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a published table."""
        return self.table(name).read_newest()
