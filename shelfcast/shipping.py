"""Distribute the library's code to the executors, for the few steps that run Python there."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from shelfcast.workspace import create_scratch_dir, write_bytes

PACKAGE_FOLDER = Path(__file__).resolve().parent
PACKAGE_ARCHIVE = "shelfcast-code.zip"
_SHIPPING_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable in every task of the application. Subsequent calls are no-ops."""
    with _SHIPPING_LOCK:
        if not any(
            name.endswith(PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            archive_path = (
                f"{create_scratch_dir(spark, lasting=True)}/{PACKAGE_ARCHIVE}"
            )
            write_bytes(spark, archive_path, _zip_package())
            spark.sparkContext.addPyFile(archive_path)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in sorted(PACKAGE_FOLDER.rglob("*.py")):
            archive.write(file, file.relative_to(PACKAGE_FOLDER.parent))
    return buffer.getvalue()
