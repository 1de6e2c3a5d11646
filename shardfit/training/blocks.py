"""Size-bounded blocks of consecutive examples, each serialized into one DataFrame row.

Every iteration rescans all cached examples. Binary columns let NumPy read a block as a few buffers instead of value
by value. A block holds either whole shards or one chunk of a shard that is split across multiple blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from shardfit.training.matrices import DenseMatrix, SparseMatrix, run_starts

# Block ID = (partition ID << PARTITION_SHIFT) + index within the partition, so IDs preserve row order.
PARTITION_SHIFT = 32

# Values stored per example in addition to its features: a label and a sampling key.
ROW_OVERHEAD = 2

BLOCK_SCHEMA = pa.schema(
    [
        ("block_id", pa.int64()),
        ("shard_id", pa.int64()),
        ("is_split", pa.bool_()),
        ("shard_ids", pa.list_(pa.int64())),
        ("rows", pa.int64()),
        ("numbers", pa.int64()),
        ("place", pa.int64()),
        ("shard_rows", pa.int64()),
        ("columns", pa.list_(pa.int32())),
        ("shard_sizes", pa.binary()),
        ("keys", pa.binary()),
        ("labels", pa.binary()),
        ("entry_values", pa.binary()),
        ("entry_rows", pa.binary()),
        ("column_sizes", pa.binary()),
    ]
)


@dataclass(frozen=True)
class Block:
    """A deserialized block of examples.

    :param shard_id: the lowest shard ID in the block. That shard's rows come first.
    :param shard_sizes: the row count of each shard in the block.
    :param keys: the sampling key of each row.
    :param labels: one array per target.
    :param place: for tiny batches on a split shard, this block's offset within the shard's sampled rows.
    :param shard_rows: for tiny batches on a split shard, the shard's total sampled row count.
    """

    shard_id: int
    is_split: bool
    shard_sizes: np.ndarray
    keys: np.ndarray
    labels: np.ndarray
    matrix: DenseMatrix | SparseMatrix
    place: int | None = None
    shard_rows: int | None = None

    def __len__(self) -> int:
        return len(self.keys)

    @classmethod
    def from_examples(cls, rows: pa.Table) -> Block:
        """Build a block from ``(shard_id, is_split, key, labels, features)`` rows sorted by shard."""
        shard_ids, shard_sizes = np.unique(
            rows["shard_id"].to_numpy(), return_counts=True
        )
        vectors = rows["features"].combine_chunks()
        matrix = (
            SparseMatrix if pa.types.is_struct(vectors.type) else DenseMatrix
        ).from_arrow(vectors)
        labels = DenseMatrix.from_arrow(rows["labels"].combine_chunks()).values.T
        return cls(
            int(shard_ids[0]),
            rows["is_split"][0].as_py(),
            shard_sizes,
            rows["key"].to_numpy(),
            labels,
            matrix,
        )

    def take(self, mask: np.ndarray) -> Block:
        """Filter rows by a boolean mask, dropping shards that become empty."""
        if mask.all():
            return self
        sizes = np.add.reduceat(mask, run_starts(self.shard_sizes), dtype=np.int64)
        matrix = self.matrix.take(mask)
        return replace(
            self,
            shard_sizes=sizes[sizes > 0],
            keys=self.keys[mask],
            labels=self.labels[:, mask],
            matrix=matrix,
        )

    def pack(
        self, block_id: int, shard_ids: np.ndarray | None = None
    ) -> pa.RecordBatch:
        matrix = self.matrix
        buffers = {
            "shard_sizes": self.shard_sizes,
            "keys": self.keys,
            "labels": self.labels,
        }
        buffers["entry_values"] = matrix.values
        if isinstance(matrix, SparseMatrix):
            buffers["entry_rows"] = matrix.rows.astype(np.int32)
            buffers["column_sizes"] = np.bincount(
                matrix.slots, minlength=len(matrix.columns)
            ).astype(np.int32)
        record = {
            "block_id": block_id,
            "shard_id": self.shard_id,
            "is_split": self.is_split,
            "shard_ids": [self.shard_id] if shard_ids is None else shard_ids,
            "rows": len(self),
            "numbers": matrix.values.size + ROW_OVERHEAD * len(self),
            "place": self.place,
            "shard_rows": self.shard_rows,
            "columns": matrix.columns,
        }
        header = pa.RecordBatch.from_pylist([record], BLOCK_SCHEMA)
        columns = [
            _to_binary_array(buffers[name]) if name in buffers else header[name]
            for name in BLOCK_SCHEMA.names
        ]
        return pa.record_batch(columns, schema=BLOCK_SCHEMA)

    @classmethod
    def unpack(cls, batch: pa.RecordBatch, row_index: int) -> Block:
        """Deserialize the packed block at ``row_index`` without copying its buffers."""

        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(batch[name][row_index].as_buffer(), dtype)

        keys = read_array("keys", np.int64)
        values = read_array("entry_values", np.float64)
        if batch["entry_rows"][row_index].is_valid:
            columns = batch["columns"][row_index].values.to_numpy()
            slots = np.repeat(
                np.arange(len(columns)), read_array("column_sizes", np.int32)
            )
            matrix = SparseMatrix(
                len(keys),
                columns,
                read_array("entry_rows", np.int32).astype(np.intp),
                slots,
                values,
            )
        else:
            matrix = DenseMatrix(values.reshape(len(keys), -1))
        return cls(
            shard_sizes=read_array("shard_sizes", np.int64),
            keys=keys,
            labels=read_array("labels", np.float64).reshape(-1, len(keys)),
            matrix=matrix,
            **{
                name: batch[name][row_index].as_py()
                for name in ("shard_id", "is_split", "place", "shard_rows")
            },
        )


def pack_partition(
    batches: Iterable[pa.RecordBatch], block_values: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition of examples, sorted by shard, into blocks of about ``block_values`` values."""
    return _assign_block_ids(_split_into_blocks(batches, block_values))


def pack_unsorted(
    batches: Iterable[pa.RecordBatch], block_values: int
) -> Iterator[pa.RecordBatch]:
    """Pack examples into blocks in arrival order, treating each shard's rows within a block as a whole shard."""
    single_shard = (
        _with_constants(
            batch.append_column("own", batch["shard_id"]), shard_id=0, is_split=True
        )
        for batch in batches
    )
    blocks = (
        rows.drop_columns("shard_id").rename_columns({"own": "shard_id"})
        for rows in _split_into_blocks(single_shard, block_values)
    )
    return _assign_block_ids(
        _with_constants(_sorted_by_shard(rows), is_split=False) for rows in blocks
    )


def pack_as_shard(
    batches: Iterator[pa.RecordBatch], block_values: int, shard_values: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition as one shard, splitting it across blocks only if it exceeds ``shard_values`` values."""
    buffered, num_values = [], 0
    while num_values <= shard_values and (batch := next(batches, None)) is not None:
        buffered.append(batch)
        num_values += int(_row_sizes(pa.Table.from_batches([batch])).sum())
    is_split = num_values > shard_values
    return pack_partition(
        (
            _with_constants(batch, is_split=is_split)
            for batch in chain(buffered, batches)
        ),
        block_values,
    )


def _to_binary_array(values: np.ndarray) -> pa.Array:
    """Wrap a contiguous array as a single-element Arrow binary array without copying."""
    buffers = np.array([0, values.nbytes], np.int32), values.ravel().view(np.uint8)
    return pa.Array.from_buffers(pa.binary(), 1, [None, *map(pa.py_buffer, buffers)])


def _assign_block_ids(blocks: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Pack each block with an ID derived from its ``partition`` column.

    The task's own partition ID can't be used because it changes when the partition is recomputed within a union.
    """
    for block_index, rows in enumerate(blocks):
        block_id = (rows["partition"][0].as_py() << PARTITION_SHIFT) + block_index
        yield Block.from_examples(rows).pack(
            block_id, rows["shard_id"].unique().to_numpy()
        )


def _with_constants[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows, **constants: int | bool
) -> Rows:
    for name, value in constants.items():
        rows = rows.set_column(
            rows.schema.get_field_index(name), name, pa.repeat(value, len(rows))
        )
    return rows


def _sorted_by_shard(rows: pa.Table) -> pa.Table:
    shard_ids = rows["shard_id"].to_numpy()
    return (
        rows
        if (shard_ids[1:] >= shard_ids[:-1]).all()
        else rows.take(np.argsort(shard_ids, kind="stable"))
    )


def _row_sizes(rows: pa.Table) -> np.ndarray:
    vectors = rows["features"]
    lists = vectors.flatten()[0] if pa.types.is_struct(vectors.type) else vectors
    return (
        np.concatenate([chunk.value_lengths().to_numpy() for chunk in lists.chunks])
        + ROW_OVERHEAD
    )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_values: int
) -> Iterator[pa.Table]:
    """Rechunk Arrow batches into one table per block, buffering only the incomplete block."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        starts = _block_starts(rows, block_values)
        for start, end in pairwise(starts):
            yield rows.slice(start, end - start)
        pending = rows.slice(starts[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _block_starts(rows: pa.Table, block_values: int) -> np.ndarray:
    """Return the starting row offset of each block.

    A block ends when it is full, but never inside an unsplit shard. A split shard always gets its own blocks.
    """
    shard_ids = rows["shard_id"].to_numpy()
    is_split = rows["is_split"].to_numpy()
    is_shard_start = np.append(True, shard_ids[1:] != shard_ids[:-1])
    is_forced_boundary = is_shard_start & (is_split | np.append(True, is_split[:-1]))
    candidates = np.flatnonzero(is_shard_start | is_split)
    is_full = (
        np.diff(run_starts(_row_sizes(rows))[candidates] // block_values, prepend=0) > 0
    )
    return candidates[is_full | is_forced_boundary[candidates]]
