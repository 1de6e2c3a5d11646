"""Global ordering and running totals using deterministic range partitioning instead of an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from shardfit.llm.staging import nested_literal, get_shuffle_partitions, uniform
from shardfit.operators.numbering import sum_before

_SAMPLES_PER_RANGE = 64
_RANGE_BYTES = 256 << 20

# Estimated per-row overhead, excluding the payload.
_ROW_BYTES = 64


def with_key_ranges(
    df: DataFrame, order: Sequence[str], payload_bytes: Column | int = 0
) -> tuple[DataFrame, int]:
    """Add a ``key_range`` id that splits the rows evenly in ascending ``order``, and also return the number of ranges.

    There is about one range per shuffle partition, or more if ranges would exceed 256 MB based on ``payload_bytes``.
    Unlike with ``repartitionByRange``, the bounds are literals in the query plan, so they are consistent across jobs
    and stage retries.
    """
    keys = df.select(*order)
    num_rows, total_bytes = df.agg(
        count("*"), F.sum(lit(_ROW_BYTES) + payload_bytes)
    ).first()
    sample_fraction = (
        _SAMPLES_PER_RANGE
        * max(
            get_shuffle_partitions(df.sparkSession), (total_bytes or 0) / _RANGE_BYTES
        )
        / max(num_rows, 1)
    )
    sorted_sample = sort_array(collect_set(struct(*order)))
    split_points = F.filter(
        sorted_sample, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
    )
    bounds_json, num_bounds = (
        keys.where(uniform(*order) < sample_fraction)
        .agg(to_json(split_points), size(split_points))
        .first()
    )
    bounds = from_json(lit(bounds_json), ArrayType(keys.schema))

    def bisect_step(low: Column, step: Column) -> Column:
        return when(get(bounds, low + step - 1) < struct(*order), low + step).otherwise(
            low
        )

    steps = nested_literal(
        [1 << bit for bit in reversed(range(num_bounds.bit_length()))], "array<int>"
    )
    return (
        df.withColumn("key_range", aggregate(steps, lit(0), bisect_step)),
        num_bounds + 1,
    )


def total_before_range(df: DataFrame, weight: str) -> Column:
    """Sum ``weight`` over the ranges preceding each row's ``key_range``. Collects one total per range to the driver."""
    totals = dict(df.groupBy("key_range").agg(F.sum(weight)).collect())
    prefix_sums = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return get(nested_literal(list(prefix_sums), "array<long>"), col("key_range"))


def with_running_total(
    df: DataFrame,
    order: Sequence[str],
    weight: str,
    name: str,
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Range-partition and sort by ``order``, and add the sum of ``weight`` over all preceding rows.

    The order and weight columns are scanned several times, so the input should be materialized.
    """
    ranged_df, num_ranges = with_key_ranges(df, order, payload_bytes)
    running_total = total_before_range(ranged_df, weight) + sum_before(
        weight, ["key_range"], order
    )
    return (
        ranged_df.repartitionById(num_ranges, "key_range")
        .withColumn(name, running_total)
        .drop("key_range")
    )
