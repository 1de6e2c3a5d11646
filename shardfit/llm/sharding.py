"""Stratified sharding: interleave sources proportionally so that every shard has the corpus's source distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from shardfit.llm.ordering import with_running_total
from shardfit.llm.staging import require_positive, staged
from shardfit.operators.lookups import broadcast_if_small


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    stratify_by: str = "source",
    identity: tuple[str, ...] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive zero-based position within its shard.

    Rows within each source are ordered by a seeded hash of the ``identity`` columns. The row with rank ``r`` out of
    ``n`` gets the fractional rank ``(r + 1/2) / n``. All rows are then sorted by fractional rank and split into
    ``num_shards`` ranges whose sizes differ by at most one. Each shard, and any contiguous slice of it, therefore has
    every source in proportion. Both sorts are range-partitioned and use only a few numeric columns, so a source of any
    size is distributed across all tasks.

    Null sources form their own stratum, and null ids or texts are hashed like any other value. Ties in fractional rank
    are broken by a seeded order of the sources, and duplicate rows get separate slots. With fewer rows than shards,
    some shards are empty. Other columns pass through, and empty input gives empty output.
    """
    require_positive(shards=num_shards)
    rows_df = staged(
        docs.drop("shard", "slot").select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("row_id"),
            xxhash64(lit(seed), stratify_by).alias("stratum"),
            xxhash64(lit(seed), *identity).alias("draw"),
        )
    )
    num_rows = rows_df.count()
    sort_keys_df = rows_df.select("row_id", "stratum", "draw", lit(1).alias("one"))
    shuffled_df = staged(
        with_running_total(sort_keys_df, ["stratum", "draw", "row_id"], "one", "place")
    )
    strata_df = staged(
        shuffled_df.groupBy("stratum").agg(
            F.min("place").alias("first"), count("*").alias("size")
        )
    )
    fractional_rank = (col("place") - col("first") + 0.5) / col("size")
    ranked_df = shuffled_df.join(broadcast_if_small(strata_df, 3), "stratum")
    ranked_df = ranked_df.select(
        "row_id", "stratum", "one", fractional_rank.alias("fraction")
    )
    assignments_df = (
        with_running_total(ranked_df, ["fraction", "stratum"], "one", "place")
        .withColumn(
            "shard", expr(f"int(place * {num_shards}L div {max(num_rows, 1)}L)")
        )
        .select(
            "row_id",
            "shard",
            expr(
                f"place - (shard * {num_rows}L + {num_shards - 1}) div {num_shards}"
            ).alias("slot"),
        )
    )
    return rows_df.join(assignments_df, "row_id").select("row.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by ``shard`` with files in ``slot`` order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
