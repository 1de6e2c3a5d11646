"""Distributed row numbering within groups of any size.

A window partitioned by group processes each group in a single task. Instead, this module splits groups into sorted
runs that tasks number independently, and applies a window to only one row of counts per run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from shardfit.operators.lookups import broadcast_if_small
from shardfit.storage import checkpoint_table

# Conservative size estimate for one row of run counts, since its key may be a file path.
_RUN_VALUES = 32


def sum_before(
    value_col: str, group: Sequence[str], order: Sequence[Column | str]
) -> Column:
    """Return a window expression that sums ``value_col`` over the preceding rows in the group."""
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def exclusive_running_sum(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the zero-based row index ``place`` within each ``group``, and the group size ``group_rows``.

    Rows are numbered by ascending ``order``. Ties get consecutive indices and are also distributed across tasks, by
    source partition.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*group, *order, "_origin")
        .sortWithinPartitions(*group, *order)
        .select(*df.columns, spark_partition_id().alias("_range"))
    )
    # Range boundaries are sampled and can vary between jobs. Checkpoint so counts and rows use the same partitioning.
    indexed_df = checkpoint_table(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    return number_sorted_rows(
        indexed_df, {name: col(name) for name in group}, [*group, "_range"]
    ).drop("_range")


def number_sorted_rows(
    indexed_df: DataFrame,
    group: Mapping[str, Column],
    run_cols: Sequence[str],
    max_runs: int | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Add ``place`` and ``group_rows`` to a sorted DataFrame whose partitioning and order are stable across jobs.

    :param indexed_df: must have a ``_position`` column that increments by one within each partition.
    :param run_cols: columns that identify and order the runs. A run is a sequence of consecutive rows in one partition.
    :param group: the grouping columns, as expressions over ``run_cols``.
    :param max_runs: a known upper bound on the number of runs.
    :param order: sort expressions over ``run_cols`` that take precedence over those columns when ordering the runs.
    """
    runs_df = (
        indexed_df.groupBy(*run_cols)
        .agg(count("*").alias("rows"), F.min("_position").alias("first"))
        .withColumns(group)
    )
    offsets_df = runs_df.withColumns(
        {
            "_shift": sum_before("rows", list(group), [*order, *run_cols])
            - col("first"),
            "group_rows": F.sum("rows").over(Window.partitionBy(*group)),
        }
    ).drop("rows", "first")
    joined_df = indexed_df.join(
        broadcast_if_small(checkpoint_table(offsets_df), _RUN_VALUES, max_runs),
        list(run_cols),
    )
    return joined_df.withColumn("place", col("_position") + col("_shift")).drop(
        "_position", "_shift"
    )
