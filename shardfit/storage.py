"""Storage utilities: the shared checkpoint directory, checkpointing, and versioned tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_COMPLETE_ATTEMPT = re.compile(r"/version=(\d+)/(attempt=\w+)/_SUCCESS$")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which must be accessible to all executors.

    The setting is required on a cluster. Local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shardfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return it with its lineage truncated."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of :func:`checkpoint_table` for iterative joins.

    A checkpoint retains the planner's size estimate, which every join multiplies, so after about twenty iterations
    query planning alone takes minutes. A Parquet scan is estimated from the actual file size.
    """
    path = new_checkpoint_path(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pin_input_splits(df: DataFrame) -> DataFrame:
    """Plan the scan now so that later jobs and retries read the same input splits. Nothing is computed or stored.

    Otherwise each job recomputes the splits, which change when executors are added or removed.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


class VersionedTable:
    """A Parquet table stored as numbered, atomically committed versions.

    Each write goes to a new ``version=N/attempt=ID`` directory and is committed once Spark writes its ``_SUCCESS``
    marker. Nothing is overwritten or deleted, so an interrupted job leaves only an uncommitted attempt, which readers
    ignore. A version can be a full snapshot (see :meth:`read`) or an increment (see :meth:`read_all`). Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def versions(self) -> list[int]:
        """List the committed versions in ascending order."""
        return sorted(self._complete())

    def has(self, version: int) -> bool:
        return bool(self._complete(version))

    def commit(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as ``version`` unless that version is already committed, making replays idempotent."""
        if not self.has(version):
            self._write(version, df.write.format("parquet"))

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next snapshot and return a DataFrame backed by the written files."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish_files(df.write.format("parquet"))
        )

    def publish_files(self, writer: DataFrameWriter) -> str:
        """Write the next snapshot in the writer's format and return its path."""
        return self._write(max(self.versions(), default=0) + 1, writer)

    def newest_folder(self) -> str | None:
        paths = self._complete()
        return paths[max(paths)] if paths else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read a single version, defaulting to the latest."""
        paths = self._existing(version)
        return self.spark.read.parquet(paths[max(paths)])

    def read_all(self, since: int = 0) -> DataFrame:
        """Read all versions from ``since`` (inclusive), with a ``version`` column."""
        paths = [path for version, path in self._existing().items() if version >= since]
        return (
            self.spark.read.option("basePath", self.folder)
            .parquet(*paths)
            .drop("attempt")
        )

    def _write(self, version: int, writer: DataFrameWriter) -> str:
        path = f"{self.folder}/version={version}/attempt=a{uuid.uuid4().hex}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    def _existing(self, version: int | None = None) -> dict[int, str]:
        paths = self._complete(version)
        if not paths:
            requested = "version" if version is None else f"version {version}"
            raise FileNotFoundError(f"{self.folder} holds no complete {requested}")
        return paths

    def _complete(self, version: int | None = None) -> dict[int, str]:
        """Map committed versions to their paths. Uses the Hadoop API because Spark readers hide ``_SUCCESS`` files."""
        escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder)
        pattern = f"{escaped_folder}/version={'*' if version is None else version}/attempt=*/_SUCCESS"
        glob = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        markers = (
            glob.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(glob)
            or []
        )
        matches = [
            _COMPLETE_ATTEMPT.search(path)
            for path in sorted(marker.getPath().toString() for marker in markers)
        ]
        return {
            int(match[1]): f"{self.folder}/version={match[1]}/{match[2]}"
            for match in matches
            if match
        }
