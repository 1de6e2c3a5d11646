"""Streaming ingestion of LIBSVM lines into a training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from shardfit.sources import libsvm
from shardfit.storage import VersionedTable
from shardfit.streaming.changes import ChangeLog


class LibsvmIngest:
    """Appends valid lines to ``examples`` and malformed lines to ``quarantine``, and maintains per-file ``totals``.

    Each micro-batch is parsed once and committed to every table with its batch ID as the version. A batch replayed
    after a restart writes only the missing versions, so no line is counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.examples = VersionedTable(spark, f"{folder}/examples")
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")
        self.totals = ChangeLog(spark, f"{folder}/totals", _merge_file_totals)

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """:param lines_df: a streaming DataFrame of ``(line_id, file_id, line_text)``."""
        return lines_df.writeStream.foreachBatch(self.add_batch).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def add_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = libsvm.parse_lines(libsvm.rebalance_lines(lines_df)).persist()
        totals = parsed_df.groupBy("file_id").agg(
            count_if(col("verdict") == libsvm.EXAMPLE).alias("examples"),
            count_if(col("verdict").isin(*libsvm.MALFORMED_REASONS)).alias("malformed"),
            coalesce(F.sum(array_size("indices")), lit(0)).alias("entries"),
            libsvm.dimension().alias("dimension"),
            F.min("raw_label").alias("min_label"),
            F.max("raw_label").alias("max_label"),
        )
        try:
            self.examples.commit(batch_id, libsvm.filter_valid_lines(parsed_df))
            self.quarantine.commit(batch_id, libsvm.filter_malformed_lines(parsed_df))
            self.totals.add(totals, batch_id)
        finally:
            parsed_df.unpersist()


def _merge_file_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in ("examples", "malformed", "entries")),
        F.max("dimension").alias("dimension"),
        F.min("min_label").alias("min_label"),
        F.max("max_label").alias("max_label"),
    )
