"""A keyed result table, updated incrementally by a stream at a cost proportional to the micro-batch size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shardfit.storage import VersionedTable


class ChangeLog:
    """A merge-on-read table that stores each micro-batch's changes, with periodic snapshots to keep reads fast.

    :param merge: reduces rows with a ``version`` column to one row per key, dropping that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_interval: int = 100,
    ):
        self.changes = VersionedTable(spark, f"{folder}/changes")
        self.snapshots = VersionedTable(spark, f"{folder}/snapshots")
        self.merge = merge
        self.snapshot_every = snapshot_interval

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's changes. This ``foreachBatch`` sink is idempotent on replay."""
        if self.changes.has(batch_id):
            # Force evaluation: a stateful query only commits its state if the batch is computed.
            changes_df.write.format("noop").mode("append").save()
        self.changes.commit(batch_id, changes_df)
        if (batch_id + 1) % self.snapshot_every == 0:
            self.snapshots.commit(batch_id, self.read())

    def read(self) -> DataFrame:
        snapshot_version = max(self.snapshots.versions(), default=None)
        if snapshot_version is None:
            return self.merge(self.changes.read_all())
        snapshot_df = self.snapshots.read(snapshot_version)
        if not self.changes.has(snapshot_version + 1):
            return snapshot_df
        changes_df = self.changes.read_all(since=snapshot_version + 1)
        return self.merge(
            changes_df.unionByName(
                snapshot_df.withColumn("version", lit(snapshot_version))
            )
        )
