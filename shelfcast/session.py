"""SparkSession creation and session utilities."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings only affect performance; no result depends on them.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # MLlib shuffles its histograms and broadcasts its trees with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    # Listing a landing directory would otherwise launch one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Use a shuffled hash join to avoid sorting the sales when every lookup partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One sketch per product and week fits in a task; the default of 128 groups would force a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 4_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def iterative_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count for a table that an iterative algorithm scans repeatedly.

    The count is high enough to use the cores and fit each partition in memory, but avoids partitions
    so small that per-iteration task overhead outweighs the extra parallelism.
    """
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    return max(useful_parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)
