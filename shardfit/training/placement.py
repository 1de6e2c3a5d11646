"""Partition rows by shard before packing them for a local optimizer.

A shard that fits in one task is co-located in a single partition, so that task can run all its local steps. A shard
that is too large or would cause a straggler is split across blocks and tasks, regardless of skew in shard sizes or
row ids. Unsplit shards are assigned to tasks by size to balance the load. Rows are shuffled at most once.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from shardfit.functions.vectors import FeatureSpace
from shardfit.limits import BLOCK_VALUES, PARTITION_VALUES, SHARD_VALUES
from shardfit.operators.lookups import broadcast_if_small, small_table
from shardfit.sources.examples import NoExamplesError
from shardfit.storage import checkpoint_table
from shardfit.training.blocks import ROW_OVERHEAD

# Maximum number of split shards spread across every partition. More would fragment the partitions into tiny blocks.
_MAX_SHARD_PIECES = 256

# A shard no larger than the average partition stays unsplit up to this multiple of the shard size limit.
_EVEN_SHARD_FACTOR = 8

# A worker loads an unsplit shard fully into memory, so cap that relaxed limit at this many regular blocks.
_EVEN_SHARD_BLOCKS = 16

# If more than this many shards of a given size fit in an average partition, hash partitioning balances them well enough.
_ASSIGNED_SHARDS_PER_TASK = 64

# An input partition up to this multiple of the partition size limit does not justify a full shuffle.
_IN_PLACE_FACTOR = 2


def partition_shards(
    flagged_df: DataFrame, space: FeatureSpace, ordered: bool
) -> tuple[DataFrame, int]:
    """Partition the ``usable`` rows, sort them by shard and add ``is_split``. Also return the total input row count.

    :param ordered: keep each shard in ``row_id`` order within and across partitions, as required for tiny batches.
    """
    spark = flagged_df.sparkSession
    sizes_df = checkpoint_table(_sizes(flagged_df, space, "shard_id"))
    totals_df = sizes_df.selectExpr(
        "sum(rows)", "sum(numbers)", "count(*)", "max(numbers)"
    )
    total_rows, num_values, num_shards, max_shard_size = totals_df.first()
    if not total_rows:
        raise NoExamplesError

    df = flagged_df.where("usable")
    num_partitions = estimate_num_partitions(spark, num_values)
    limit = SHARD_VALUES.of(spark)
    relaxed_limit = min(
        _EVEN_SHARD_FACTOR * limit,
        _EVEN_SHARD_BLOCKS * BLOCK_VALUES.of(spark),
        num_values // num_partitions,
    )
    # Tiny batches need one sweep whether or not a shard is split, so larger blocks would only use more memory.
    split_threshold = limit if ordered else max(limit, relaxed_limit)
    sizes_df = sizes_df.withColumn("is_split", col("numbers") > split_threshold)
    num_split_shards = (
        sizes_df.where("is_split").count() if max_shard_size > split_threshold else 0
    )
    if not num_split_shards:
        df = _balance_partitions(df, sizes_df, num_values, num_partitions).withColumn(
            "is_split", lit(False)
        )
    elif (
        not ordered
        and num_shards <= min(2 * num_split_shards, _MAX_SHARD_PIECES)
        and _can_skip_shuffle(flagged_df, space)
    ):
        # There are few shards and at least half are large, so co-locating the small ones is not worth a shuffle.
        df = df.withColumn("is_split", lit(True))
    else:
        split_shards_df = broadcast_if_small(
            sizes_df.where("is_split").select("shard_id", "is_split"),
            2,
            num_split_shards,
        )
        joined_df = df.withColumn("origin", spark_partition_id()).join(
            split_shards_df, "shard_id", "left"
        )
        if ordered or num_split_shards > _MAX_SHARD_PIECES:
            df = joined_df.repartitionByRange(num_partitions, "shard_id", *_salt_keys())
        else:
            df = _balance_partitions(
                joined_df, sizes_df, num_values, num_partitions, *_salt_keys()
            )
        df = df.fillna({"is_split": False})
    return (
        df.sortWithinPartitions(["shard_id", "row_id"] if ordered else ["shard_id"]),
        total_rows,
    )


def estimate_num_partitions(spark: SparkSession, num_values: int) -> int:
    """Return a partition count that bounds partition size and uses as much parallelism as the block count allows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_values / BLOCK_VALUES.of(spark)),
    )
    return max(parallelism, math.ceil(num_values / PARTITION_VALUES.of(spark)))


def _balance_partitions(
    df: DataFrame,
    sizes_df: DataFrame,
    num_values: int,
    num_partitions: int,
    *salt: Column,
) -> DataFrame:
    """Repartition the rows to balance the load across tasks.

    Large unsplit shards are assigned greedily, largest first, to the least-loaded task; the rest are hash partitioned.
    Hashing alone would give some tasks several of the largest shards and others none.
    """
    large_shards_df = sizes_df.where(
        f"NOT is_split AND numbers > {num_values // (_ASSIGNED_SHARDS_PER_TASK * num_partitions)}"
    ).dropna()
    load_heap = [(0, task) for task in range(num_partitions)]
    assignments = []
    for size, shard_id in sorted(
        (
            large_shards_df.select("numbers", "shard_id").collect()
            if num_partitions > 1
            else []
        ),
        reverse=True,
    ):
        load, task = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, task))
        assignments.append((shard_id, task))
    if not assignments:
        return df.repartition(num_partitions, "shard_id", *salt)
    assignments_df = broadcast_if_small(
        small_table(df.sparkSession, assignments, "shard_id long, task int"),
        2,
        len(assignments),
    )
    hash_partition = pmod(F.hash("shard_id", *salt), lit(num_partitions))
    return (
        df.join(assignments_df, "shard_id", "left")
        .repartitionById(num_partitions, coalesce("task", hash_partition))
        .drop("task")
    )


def _can_skip_shuffle(df: DataFrame, space: FeatureSpace) -> bool:
    """Return whether the input partitions are small enough to use without a shuffle.

    Files are split by compressed size, which does not bound the uncompressed size of a partition.
    """
    max_partition_size = (
        _sizes(df, space, spark_partition_id()).agg(F.max("numbers")).first()[0]
    )
    return max_partition_size <= _IN_PLACE_FACTOR * PARTITION_VALUES.of(df.sparkSession)


def _sizes(df: DataFrame, space: FeatureSpace, group_key: Column | str) -> DataFrame:
    """Count the rows and values per group.

    Unusable rows are included, which gives an upper bound without having to read dense features.
    """
    width = (
        "greatest(array_size(features.vals), 0)" if space.sparse else space.dimension
    )
    agg_exprs = expr("count(*) AS rows"), expr(
        f"sum({width} + {ROW_OVERHEAD}) AS numbers"
    )
    return df.groupBy(group_key).agg(*agg_exprs)


def _salt_keys() -> list[Column]:
    """Return salt columns that distribute split shards by ``row_id``, and duplicate row ids by source partition."""
    return [when(col("is_split"), col(name)) for name in ("row_id", "origin")]
