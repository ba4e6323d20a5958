"""List and batch files for incremental ingestion without opening them."""

import re
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.text import natural_sort_key

FILES_PER_BATCH = 2000


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name`, `n_bytes` and `modified_ms` of every non-empty file under `path`."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "_metadata.file_path AS file_name",
        "length AS n_bytes",
        "unix_millis(modificationTime) AS modified_ms",
    )


def file_batches(
    files: DataFrame, batch_size: int = FILES_PER_BATCH
) -> Iterator[list[Row]]:
    """Yield a file listing in batches of at most `batch_size` rows, in natural sort order by file name."""
    if batch_size < 1:
        raise ValueError("A batch holds at least one file")
    sort_key = natural_sort_key("file_name")
    remaining = files
    while batch := remaining.orderBy(sort_key).take(batch_size):
        yield batch
        if len(batch) < batch_size:
            return
        with_cursor = files.withColumn("_last", F.lit(batch[-1].file_name))
        remaining = with_cursor.filter(sort_key > natural_sort_key("_last")).drop(
            "_last"
        )


def reader_path(file_name: str) -> str:
    """URL-decode a Spark-reported `file_name` and escape glob characters so Spark reads only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_name))
