"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Tuned for many short jobs with Python tasks. Both options must be set before the session starts.
RECOMMENDED_CONF = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with ``settings`` applied on top of the recommended configuration."""
    builder = SparkSession.builder.appName("shardfit").config(
        map={**RECOMMENDED_CONF, **(settings or {})}
    )
    return (
        SparkSession.getActiveSession()
        or (builder.master(master) if master else builder).getOrCreate()
    )
