"""Size thresholds for choosing between execution plans. Each is a Spark session config.

Limits never truncate or change a result: exceeding one falls back to an equivalent plan with lower peak memory use.
The exception is ``MODEL_VALUES``, which has no fallback, so exceeding it fails the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class LimitConfig:
    """The key and default value of a positive integer Spark config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, got {value}")
        return value


# Number of values packed into one cached block of examples.
BLOCK_VALUES = LimitConfig("spark.shardfit.blockValues", 1 << 18)

# Shards with up to this many values are always trained in a single task. So are shards up to 8x this size, unless they
# exceed 16 blocks or the average number of examples per task, or use tiny batches. All other shards are split.
SHARD_VALUES = LimitConfig("spark.shardfit.shardValues", 1 << 21)

# Number of values per partition of a cached training set.
PARTITION_VALUES = LimitConfig("spark.shardfit.partitionValues", 1 << 25)

# Maximum number of values to broadcast or collect at once. Larger models and lookup tables are joined instead.
BROADCAST_VALUES = LimitConfig("spark.shardfit.broadcastValues", 1 << 23)

# Maximum number of weights passed in one array to a custom loss or update rule that needs the whole model.
MODEL_VALUES = LimitConfig("spark.shardfit.modelValues", 1 << 27)

# Maximum number of models, classes or requests that share one scan of the examples. Larger sets are paginated.
PAGE_ROWS = LimitConfig("spark.shardfit.pageRows", 128)

# Maximum bytes of output that a Python worker buffers on local disk while it is still reading its input.
BURST_BYTES = LimitConfig("spark.shardfit.burstBytes", 1 << 27)
