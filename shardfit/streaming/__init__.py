"""Structured Streaming jobs. Each stores its tables and checkpoint under one directory and resumes from it.

A job's ``writer`` returns a configured ``DataStreamWriter``. Start it with any trigger, or pass it to :func:`drain`.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def drain(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
