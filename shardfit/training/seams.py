"""Build tiny batches for shards that span multiple blocks.

A block can be split into batches locally given its offset: the number of sampled rows that precede it in its shard.
Offsets are looked up only once per *piece*, a shard's consecutive blocks within one partition; each task then keeps a
running offset over its own blocks. Only *boundary batches*, which span two or more blocks, need a shuffle. That is
less than two batches of rows per block, so the cached examples stay in place even when every iteration resamples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode,
    shiftright,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from shardfit.functions.draws import sample_mask
from shardfit.limits import BROADCAST_VALUES
from shardfit.operators.numbering import sum_before
from shardfit.storage import checkpoint_table
from shardfit.training.blocks import PARTITION_SHIFT, Block
from shardfit.training.kernels import advance_shard_offset, split_shard_range, draw
from shardfit.training.layout import BLOCK_COLUMNS, TrainingSet
from shardfit.training.matrices import DenseMatrix
from shardfit.training.settings import Settings
from shardfit.training.transport import BLOCK_BATCH_BYTES, arrow_batch_limit

# Sampling is deterministic, so one scan finds the boundary batches for up to this many sampled iterations.
_LOOKAHEAD_ITERATIONS = 16

_PIECE_KEYS = ("shard_id", "piece")
_OFFSET_COLUMNS = ("iteration", "place", "shard_rows")


def can_broadcast_offsets(data: TrainingSet) -> bool:
    """Return whether the piece offsets fit in a broadcast. If not, the training set must be keyed."""
    return _iterations_per_broadcast(data) > 0


def align_blocks_to_batches(
    data: TrainingSet, settings: Settings, iteration: int
) -> tuple[DataFrame, ...]:
    """Return block DataFrames in which each tiny batch of the iteration is fully contained in exactly one block."""
    if not data.split_shards:
        return (data.blocks,)
    is_sampled = settings.fraction < 1.0
    cache_key = (settings.batch_size, settings.fraction, settings.seed)
    target_iteration = iteration if is_sampled else 1
    if target_iteration not in data.batchings.get(cache_key, {}):
        lookahead = min(
            _iterations_per_broadcast(data) or _LOOKAHEAD_ITERATIONS,
            _LOOKAHEAD_ITERATIONS,
        )
        end = (
            min(target_iteration + lookahead, settings.iterations + 1)
            if is_sampled
            else target_iteration + 1
        )
        data.batchings[cache_key] = _precompute_batch_blocks(
            data, settings, range(target_iteration, end)
        )
    return data.batchings[cache_key][target_iteration]


def _iterations_per_broadcast(data: TrainingSet) -> int:
    """Return the number of iterations whose piece offsets fit in one broadcast."""
    num_pieces = (
        data.split_blocks
        if data.keyed
        else min(data.split_blocks, data.partitions + data.split_shards)
    )
    return BROADCAST_VALUES.of(data.spark) // max(
        num_pieces * (len(_PIECE_KEYS) + len(_OFFSET_COLUMNS)), 1
    )


def _precompute_batch_blocks(
    data: TrainingSet, settings: Settings, iterations: range
) -> dict[int, tuple[DataFrame, ...]]:
    join_hint = "broadcast" if can_broadcast_offsets(data) else "shuffle_hash"
    # Keyed blocks are unordered, so each is its own piece. Joining on that id alone avoids shuffling them.
    piece_id = (
        col("block_id") if data.keyed else shiftright("block_id", PARTITION_SHIFT)
    )
    join_keys = ["piece"] if data.keyed else list(_PIECE_KEYS)
    pieces_df = data.blocks.withColumn("piece", piece_id)
    split_df = pieces_df.where("is_split")
    with arrow_batch_limit(data.spark, BLOCK_BATCH_BYTES):
        offsets_df = checkpoint_table(
            _compute_piece_offsets(
                _count_sampled_rows(split_df, settings, iterations)
            ).select(*join_keys, *_OFFSET_COLUMNS)
        )
        piece_offsets_df = offsets_df.groupBy(join_keys).agg(
            collect_list(struct(*_OFFSET_COLUMNS)).alias("places")
        )
        with_offsets_df = split_df.join(piece_offsets_df.hint(join_hint), join_keys)
        boundary_df = checkpoint_table(
            _build_boundary_blocks(with_offsets_df, data.space.sparse, settings)
        )

    def filter_iteration(df: DataFrame, iteration: int) -> DataFrame:
        return df.where(f"iteration = {iteration}").drop("iteration")

    def build_sources(iteration: int) -> tuple[DataFrame, ...]:
        blocks_df = (
            pieces_df.drop(*_OFFSET_COLUMNS)
            .join(
                filter_iteration(offsets_df, iteration).hint(join_hint),
                join_keys,
                "left",
            )
            .drop("piece")
        )
        # A union would hide the existing partitioning of keyed blocks from the planner.
        return (
            (blocks_df, filter_iteration(boundary_df, iteration))
            if data.keyed
            else (blocks_df.unionByName(filter_iteration(boundary_df, iteration)),)
        )

    return {iteration: build_sources(iteration) for iteration in iterations}


def _count_sampled_rows(
    split_df: DataFrame, settings: Settings, iterations: range
) -> DataFrame:
    """Count the sampled rows per block and iteration, reading only the sampling keys."""

    @arrow_udf("array<long>")
    def count_sampled(packed_keys: pa.Array) -> pa.Array:
        block_keys = (
            np.frombuffer(buffer.as_buffer(), np.int64) for buffer in packed_keys
        )
        counts = [
            [
                sample_mask(keys, settings.fraction, settings.seed, i).sum()
                for i in iterations
            ]
            for keys in block_keys
        ]
        return pa.array(counts, pa.list_(pa.int64()))

    counts = array("rows") if settings.fraction == 1.0 else count_sampled("keys")
    counts_df = split_df.select(
        *_PIECE_KEYS, posexplode(counts).alias("iteration", "drawn")
    )
    return counts_df.withColumn("iteration", col("iteration") + iterations.start)


def _compute_piece_offsets(counts_df: DataFrame) -> DataFrame:
    """Compute each piece's offset among its shard's sampled rows, and the shard's sampled row count, per iteration."""
    shard_keys = ["iteration", "shard_id"]
    piece_counts_df = counts_df.groupBy(*shard_keys, "piece").agg(
        F.sum("drawn").alias("drawn")
    )
    shard_rows = F.sum("drawn").over(Window.partitionBy(*shard_keys))
    return piece_counts_df.withColumns(
        {"place": sum_before("drawn", shard_keys, ["piece"]), "shard_rows": shard_rows}
    )


def _build_boundary_blocks(
    with_offsets_df: DataFrame, sparse: bool, settings: Settings
) -> DataFrame:
    """Build one small block per boundary batch, reusing the id of the block in which the batch starts."""

    def extract_partition_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows_seen: dict = {}
        for batch in batches:
            for row_index, block_id in enumerate(batch["block_id"].to_pylist()):
                block = Block.unpack(batch, row_index)
                for offset_fields in batch["places"][row_index].as_py():
                    yield _extract_boundary_rows(
                        block, block_id, settings, rows_seen, **offset_fields
                    )

    def build_block(rows: pa.Table) -> pa.Table:
        iteration, offset, shard_rows = (
            rows[name][0].as_py() for name in _OFFSET_COLUMNS
        )
        boundary_block = replace(
            Block.from_examples(rows), place=offset, shard_rows=shard_rows
        )
        packed = boundary_block.pack(min(rows["block_id"].to_pylist()))
        return pa.Table.from_batches([packed.append_column("iteration", [iteration])])

    vector_type = (
        "struct<indices array<int>, vals array<double>>" if sparse else "array<double>"
    )
    long_fields = ", ".join(
        f"{name} long"
        for name in ("block_id", "shard_id", "iteration", "shard_rows", "place", "key")
    )
    schema = f"{long_fields}, labels array<double>, features {vector_type}"
    boundary_rows_df = with_offsets_df.mapInArrow(extract_partition_rows, schema)
    grouped_by_batch = boundary_rows_df.withColumn("is_split", lit(True)).groupBy(
        "iteration", "shard_id", "place"
    )
    return grouped_by_batch.applyInArrow(
        build_block, StructType([*BLOCK_COLUMNS, StructField("iteration", LongType())])
    )


def _extract_boundary_rows(
    block: Block,
    block_id: int,
    settings: Settings,
    passed: dict,
    iteration: int,
    place: int,
    shard_rows: int,
) -> pa.RecordBatch:
    """Return the block's sampled rows in boundary batches, with ``place`` set to each batch's start offset."""
    mask = draw(block, settings, iteration)
    place = advance_shard_offset(
        passed, (iteration, block.shard_id), place, int(mask.sum())
    )
    sizes, is_complete = split_shard_range(
        place, mask.sum(), shard_rows, settings.batch_size
    )
    is_boundary = np.repeat(~is_complete, sizes)
    mask[np.flatnonzero(mask)] = is_boundary
    boundary_rows = block.take(mask)
    constant_columns = {
        "block_id": block_id,
        "shard_id": block.shard_id,
        "iteration": iteration,
        "shard_rows": shard_rows,
    }
    return pa.record_batch(
        {
            **{
                name: np.full(len(boundary_rows), value)
                for name, value in constant_columns.items()
            },
            "place": (place + np.flatnonzero(is_boundary))
            // settings.batch_size
            * settings.batch_size,
            "key": boundary_rows.keys,
            "labels": DenseMatrix(boundary_rows.labels.T).to_arrow(),
            "features": boundary_rows.matrix.to_arrow(),
        }
    )
