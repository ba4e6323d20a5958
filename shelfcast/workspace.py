"""Shared file system utilities for scratch directories, intermediate tables and small marker files.

Intermediate results are written under ``spark.checkpoint.dir``. All executors share that
directory, so the results survive executor loss.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, setting it on the SparkContext if it has none."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_checkpoint_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, lasting: bool = False) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted on application exit.

    Unless `lasting` is true, an enclosing `scratch_scope` deletes it when the scope exits.
    """
    scratch_dir = f"{ensure_checkpoint_dir(spark)}/shelfcast-{uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if not lasting and (scoped_dirs := _scoped_scratch_dirs.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    They would otherwise accumulate in long-running applications such as streaming jobs.
    """
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            file_system, path = _resolve_hadoop_path(spark, scratch_dir)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    Besides truncating the lineage, this gives Spark accurate size statistics and enables column
    pruning downstream, neither of which `DataFrame.checkpoint` does.
    """
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate scratch tables it created."""
    path = f"{create_scratch_dir(spark)}/table"
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, with the scheme and host that Spark would use."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_non_empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the non-empty files that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(path) or []
    return [status.getPath().toString() for status in statuses if status.getLen() > 0]


def list_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(path) or []
    return [status.getPath().toString() for status in statuses if status.isDirectory()]


def get_path_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes when the file or directory is rewritten or files are added."""
    file_system, path = _resolve_hadoop_path(spark, location)
    summary = file_system.getContentSummary(path)
    modification_time = file_system.getFileStatus(path).getModificationTime()
    return f"{location}: {summary.getFileCount()} files, {summary.getLength()} bytes, {modification_time}"


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file. Fails if the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into memory."""
    return read_bytes(spark, location).decode()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small binary file into memory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Resolve the Hadoop FileSystem and Path as Spark's readers do, to support HDFS and object stores."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
