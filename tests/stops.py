"""Fault injection: interrupt a job after it writes a table's data files but before the commit marker."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from shelfcast.workspace import write_text


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def interrupt_table_writes(table_name: str) -> AbstractContextManager:
    """Return a context manager in which writes to the given table raise `Stopped` before committing."""

    def write_or_raise(spark, location, text):
        if f"/{table_name}/part=" in location:
            raise Stopped(location)
        write_text(spark, location, text)

    return patch("shelfcast.sources.stored.write_text", write_or_raise)
