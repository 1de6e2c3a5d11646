"""Tiny-batch assignments and shard statistics, exposed as DataFrames for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, least, lit

from shardfit.functions.draws import check_fraction
from shardfit.operators.numbering import exclusive_running_sum
from shardfit.sources.examples import Examples
from shardfit.storage import checkpoint_table


def assign_batches(df: DataFrame, batch_size: int) -> DataFrame:
    """Split each shard's rows into batches in ``row_id`` order. The last batch of a shard may be smaller.

    Adds the zero-based row index within the shard (``place``), the zero-based ``batch_no`` and the actual
    ``batch_size``.
    """
    _check_batch_size(batch_size)
    numbered_df = exclusive_running_sum(df, ["shard_id"], ["row_id"]).withColumn(
        "batch_no", expr(f"place DIV {batch_size}")
    )
    remaining_rows = col("group_rows") - col("batch_no") * batch_size
    return numbered_df.withColumn(
        "batch_size", least(remaining_rows, lit(batch_size)).cast("int")
    ).drop("group_rows")


def profile_shards(
    examples: Examples, catalog_df: DataFrame, fraction: float, batch_size: int
) -> DataFrame:
    """Compute size statistics for every shard in the data or in the ``(shard_id, shard_name)`` catalog.

    With ``n`` valid examples in ``P`` shards, ``load_ratio`` is the shard's example count divided by the mean ``n/P``.
    ``round_batch`` and ``shard_batch`` are the expected sample sizes by which ``minibatch`` and ``local_sgd`` divide
    their gradient sums. A shard's effective local step size therefore scales with its ``load_ratio``.
    """
    check_fraction(fraction)
    _check_batch_size(batch_size)
    counts = [count("*").alias("stored_rows"), count_if("usable").alias("examples")]
    sizes_df = checkpoint_table(examples.rows.groupBy("shard_id").agg(*counts))
    num_examples, num_shards = sizes_df.agg(
        coalesce(F.sum("examples"), lit(0)), count_if(col("examples") > 0)
    ).first()
    avg_shard_size = lit(num_examples / num_shards if num_shards else None).cast(
        "double"
    )
    return (
        sizes_df.join(catalog_df, "shard_id", "full")
        .fillna({"stored_rows": 0, "examples": 0})
        .select(
            "shard_id",
            "shard_name",
            "stored_rows",
            "examples",
            expr(f"(examples + {batch_size - 1}) DIV {batch_size}").alias(
                "tiny_batches"
            ),
            (col("examples") / avg_shard_size).alias("load_ratio"),
            lit(num_examples * float(fraction)).alias("round_batch"),
            (avg_shard_size * fraction).alias("shard_batch"),
        )
    )


def _check_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, got {batch_size}")
