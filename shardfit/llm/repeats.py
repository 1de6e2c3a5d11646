"""Count hashes across a corpus and report the repeated ones for each document.

A corpus has about as many hashed windows as words, so one Spark row per window would be several times the corpus size.
Entries are therefore packed into shuffle blocks: one row holds all entries from a few megabytes of text that fall into
the same hash bucket. Spark shuffles the blocks, and each bucket is counted within a task. The repeated entries are
shuffled back the same way, in blocks bucketed by document.

In any set of occurrences of a hash, the two earliest are enough to detect the repeat and identify the first occurrence.
The rest are marked as confirmed repeats (``settled``) locally. This pre-aggregation runs on each input batch, and again
whenever a bucket's buffer fills up, so a hot key cannot skew a bucket regardless of corpus size.

With very many buckets, a block would hold a single entry and a bucket would receive blocks from every input batch.
Blocks are then routed through intermediate combiners: a salted group collects the blocks for a range of buckets,
pre-aggregates them, and forwards the remaining entries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.recfunctions import repack_fields
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from shardfit.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    rebatch_by_bytes,
    find_duplicate_candidates,
    release_memory,
    run_offsets,
    run_start_mask,
    splitmix64_hash,
    sort_with_indices,
    span_indices,
    from_binary_array,
)
from shardfit.llm.documents import KEY_COLUMNS, KEY_SCHEMA
from shardfit.llm.staging import get_shuffle_partitions, staged

_BUCKET_BYTES = 16 << 20

# Maximum number of groups that one input batch or combiner sends blocks to.
_FAN_OUT = 1 << 13

# Above this many buckets, a document has about one entry per bucket, so its key is shuffled with every entry.
_SMALL_BLOCK_THRESHOLD = 1 << 11

_SHUFFLE_BLOCK_SCHEMA = "bucket int, settled boolean, doc_rank binary, doc_print binary, totals binary, sizes binary, records binary"
_REPEATS_SCHEMA = f"{KEY_SCHEMA}, n_entries long, repeats binary"


@dataclass(frozen=True)
class EntrySpec:
    """Specification of the entries to extract and count.

    :param extract: returns the entries for an array of texts, as ascending text indices and the matching records.
    :param record: the record dtype. Its first field is a 64-bit hash.
    :param identity: the leading fields that form an entry's key. The remaining fields order entries within a text.
    :param reported: the fields included in the output for each document.
    :param per_byte: the expected number of entries per byte of text, used to size the buckets.
    """

    extract: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    record: np.dtype
    identity: tuple[str, ...]
    reported: tuple[str, ...]
    per_byte: float

    @property
    def report(self) -> np.dtype:
        return np.dtype([(name, self.record[name]) for name in self.reported])


@dataclass(frozen=True)
class _RecordLists:
    """Record lists, each belonging to one document. ``totals`` is the document's entry count, or 0 if unknown."""

    doc_rank: np.ndarray
    doc_print: np.ndarray
    totals: np.ndarray
    sizes: np.ndarray
    records: np.ndarray

    @classmethod
    def opened(cls, blocks: pa.RecordBatch, record_dtype: np.dtype) -> _RecordLists:
        dtypes = {
            "doc_rank": np.int64,
            "doc_print": np.int64,
            "totals": np.int32,
            "sizes": np.int32,
            "records": record_dtype,
        }
        return cls(
            **{
                name: from_binary_array(blocks[name], dtype)[0]
                for name, dtype in dtypes.items()
            }
        )

    @classmethod
    def of(
        cls,
        keys: list[np.ndarray],
        owners: np.ndarray,
        records: np.ndarray,
        offsets: np.ndarray,
    ) -> _RecordLists:
        doc_indices = owners[offsets[:-1]]
        sizes = np.diff(offsets).astype(np.int32)
        return cls(*(key[doc_indices] for key in keys), 0 * sizes, sizes, records)

    @property
    def keys(self) -> list[np.ndarray]:
        return [self.doc_rank, self.doc_print]

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def chosen(self, indices: np.ndarray) -> _RecordLists:
        """Select the records at ``indices``, which must be in ascending order."""
        owners = self.owners.take(indices)
        return _RecordLists.of(
            self.keys, owners, self.records.take(indices), run_offsets(owners)
        )

    def take(self, order: np.ndarray) -> _RecordLists:
        records = self.records.take(
            span_indices(sizes_to_offsets(self.sizes)[order], self.sizes[order])
        )
        return _RecordLists(
            self.doc_rank[order],
            self.doc_print[order],
            self.totals[order],
            self.sizes[order],
            records,
        )

    def parcels(self, buckets: np.ndarray, settled: bool) -> pa.RecordBatch:
        """Serialize to shuffle blocks, with one row per run of consecutive lists in the same bucket."""
        offsets = run_offsets(buckets)
        header = {
            "bucket": buckets[offsets[:-1]].astype(np.int32),
            "settled": np.full(len(offsets) - 1, settled),
        }
        list_columns = {
            name: to_binary_array(getattr(self, name), offsets)
            for name in (*KEY_COLUMNS, "totals", "sizes")
        }
        return pa.record_batch(
            header
            | list_columns
            | {
                "records": to_binary_array(
                    self.records, sizes_to_offsets(self.sizes)[offsets]
                )
            }
        )


def find_repeats(
    texts: DataFrame, entries: EntrySpec, spare_first: bool = False, waves: int = 1
) -> DataFrame:
    """Return one row per document key with ``n_entries`` and ``repeats`` (distinct reported records, sorted ascending).

    :param texts: document keys and a non-null ``text`` column.
    :param spare_first: do not report the earliest occurrence of an entry.
    :param waves: the number of sequential passes. Each rereads the texts, counts a subset of the hashes, and needs only
        that fraction of the shuffle space. Large corpora get extra passes so that this fraction does not grow.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    estimated_bytes = (
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 0)
        * entries.per_byte
        * entries.record.itemsize
    )
    waves = _required_passes(waves, estimated_bytes / _BUCKET_BYTES)
    buckets = num_partitions * max(
        1, math.ceil(estimated_bytes / (_BUCKET_BYTES * num_partitions * waves))
    )
    max_width, *combiner_widths = _range_widths(buckets)
    buckets += -buckets % max_width

    def apply_by_bucket(blocks_df: DataFrame, func: Callable, schema: str) -> DataFrame:
        return (
            blocks_df.repartitionById(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )

    def find_bucket_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for repeats in _count_bucket(batches, entries, spare_first):
            repeats = replace(
                repeats, records=repack_fields(repeats.records[list(entries.reported)])
            )
            destinations, order = sort_with_indices(
                splitmix64_hash(repeats.doc_rank ^ repeats.doc_print)
                % (buckets * waves)
            )
            yield repeats.take(order).parcels(destinations, settled=True)
        release_memory()

    def merge_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = _gather_by_document(batches, entries.report)
        columns = [
            *repeats.keys,
            repeats.totals.astype(np.int64),
            to_binary_array(repeats.records, sizes_to_offsets(repeats.sizes)),
        ]
        yield pa.record_batch(columns, [*KEY_COLUMNS, "n_entries", "repeats"])
        release_memory()

    def run_pass(wave: int) -> DataFrame:
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                yield from _build_shuffle_blocks(
                    _keep_at_most_two_copies(batch),
                    entries,
                    buckets,
                    wave,
                    waves,
                    max_width,
                )

        def add_combiner_stage(input_df: DataFrame, width: int) -> DataFrame:
            def combine(
                key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
            ) -> Iterator[pa.RecordBatch]:
                bucket_fn = partial(_assign_buckets, entries, buckets, wave, waves)
                yield from _combine_and_forward(
                    batches, entries, bucket_fn, key[0].as_py(), width
                )

            return apply_by_bucket(input_df, combine, _SHUFFLE_BLOCK_SCHEMA)

        # An entry's destination depends on its input batch, so a retried task must read its rows in the same order.
        blocks_df = texts.sortWithinPartitions(KEY_COLUMNS).mapInArrow(
            build_blocks, _SHUFFLE_BLOCK_SCHEMA
        )
        return staged(
            apply_by_bucket(
                reduce(add_combiner_stage, combiner_widths, blocks_df),
                find_bucket_repeats,
                _SHUFFLE_BLOCK_SCHEMA,
            )
        )

    return apply_by_bucket(
        reduce(DataFrame.union, [run_pass(wave) for wave in range(waves)]),
        merge_repeats,
        _REPEATS_SCHEMA,
    )


def _required_passes(waves: int, buckets: float) -> int:
    """Scale the pass count for extra shuffle space: up to 50% for small blocks, and 100% per combiner stage."""
    return max(
        waves * len(_range_widths(buckets / waves)),
        waves + waves // 2 * (buckets > _SMALL_BLOCK_THRESHOLD),
    )


def _range_widths(buckets: float) -> list[int]:
    """Return the number of adjacent buckets whose blocks are routed together at each shuffle stage."""
    levels = max(math.ceil(math.log(max(buckets, 1), _FAN_OUT)), 1)
    return [
        math.ceil(buckets ** (1 / levels)) ** level for level in reversed(range(levels))
    ]


def _keep_at_most_two_copies(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two rows per document key, which is enough to detect repeats."""
    keys = [batch[name].to_numpy() for name in KEY_COLUMNS]
    order = np.lexsort(keys)
    extra_copies = order[2:][
        np.all([key[order[2:]] == key[order[:-2]] for key in keys], axis=0)
    ]
    return (
        batch.take(np.delete(np.arange(len(batch)), extra_copies))
        if len(extra_copies)
        else batch
    )


def _assign_buckets(
    entries: EntrySpec, buckets: int, wave: int, waves: int, records: np.ndarray
) -> np.ndarray:
    """Return each record's bucket id. Records that belong to another pass get ids outside ``range(buckets)``."""
    return (
        (splitmix64_hash(records[entries.identity[0]]) >> 32) * (buckets * waves) >> 32
    ).view(np.int64) - wave * buckets


def _build_shuffle_blocks(
    batch: pa.RecordBatch,
    entries: EntrySpec,
    buckets: int,
    wave: int,
    waves: int,
    width: int = 1,
) -> Iterator[pa.RecordBatch]:
    keys = [batch[name].to_numpy() for name in KEY_COLUMNS]
    owners, records = entries.extract(batch["text"])
    totals = np.diff(np.searchsorted(owners, np.arange(len(batch) + 1))).astype(
        np.int32
    )
    bucket_ids = _assign_buckets(entries, buckets, wave, waves, records)
    if waves > 1:
        pass_indices = np.flatnonzero((bucket_ids >= 0) & (bucket_ids < buckets))
        owners = owners.take(pass_indices)
        records = records.take(pass_indices)
        bucket_ids = bucket_ids.take(pass_indices)
    confirmed, pending = _pre_aggregate(records, owners, keys, entries)
    sizes = np.bincount(owners[confirmed], minlength=len(batch)).astype(np.int32)
    salt = (keys[0][0] ^ keys[1][0]) % buckets
    yield _RecordLists(*keys, totals, sizes, records.take(confirmed)).parcels(
        np.full(len(batch), salt), settled=True
    )
    yield _pack_by_destination(
        keys,
        owners,
        records,
        pending,
        _salt_buckets(bucket_ids.take(pending), salt, width),
    )


def _salt_buckets(buckets: np.ndarray, salt: int, width: int) -> np.ndarray:
    """Map each range of ``width`` buckets to one of its ``width`` combiners, selected by ``salt``."""
    return buckets // width * width + salt % width


def _pack_by_destination(
    keys: list[np.ndarray],
    owners: np.ndarray,
    records: np.ndarray,
    indices: np.ndarray,
    destinations: np.ndarray,
) -> pa.RecordBatch:
    destinations, indices = sort_with_indices(destinations, indices)
    owners = owners.take(indices)
    offsets = run_offsets(destinations, owners)
    return _RecordLists.of(keys, owners, records.take(indices), offsets).parcels(
        destinations[offsets[:-1]], settled=False
    )


def _pre_aggregate(
    records: np.ndarray, owners: np.ndarray, keys: list[np.ndarray], entries: EntrySpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of confirmed repeats and of pending entries (the two earliest per entry key)."""
    candidates, ranks, _, is_after_first = _groups(records, owners, keys, entries, 3)
    return np.sort(candidates[(ranks >= 2) & is_after_first]), np.delete(
        np.arange(len(records)), candidates[ranks >= 2]
    )


def _read_shuffle_blocks(
    batches: Iterator[pa.RecordBatch], entries: EntrySpec
) -> Iterator[tuple[bool, _RecordLists]]:
    """Yield ``(is_confirmed, lists)`` pairs. Pending entries are buffered, pre-aggregated as needed, and yielded last."""
    buffer, max_bytes = [], 4 * _BUCKET_BYTES
    for batch in batches:
        yield True, _RecordLists.opened(batch.filter(batch["settled"]), entries.record)
        buffer.append(batch.filter(pc.invert(batch["settled"])))
        if sum(blocks.nbytes for blocks in buffer) > max_bytes:
            lists = _RecordLists.opened(pa.concat_batches(buffer), entries.record)
            confirmed, pending = map(
                lists.chosen,
                _pre_aggregate(lists.records, lists.owners, lists.keys, entries),
            )
            yield True, confirmed
            buffer = [
                pending.parcels(0 * pending.sizes, settled=False).cast(batch.schema)
            ]
            max_bytes = max(max_bytes, 2 * buffer[0].nbytes)
    lists = _RecordLists.opened(pa.concat_batches(buffer), entries.record)
    buffer.clear()
    yield False, lists


def _combine_and_forward(
    batches: Iterator[pa.RecordBatch],
    entries: EntrySpec,
    bucket_fn: Callable,
    number: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    for is_confirmed, lists in _read_shuffle_blocks(batches, entries):
        if not is_confirmed:
            confirmed, pending = _pre_aggregate(
                lists.records, lists.owners, lists.keys, entries
            )
            destinations = _salt_buckets(
                bucket_fn(lists.records).take(pending), number, width
            )
            yield _pack_by_destination(
                lists.keys, lists.owners, lists.records, pending, destinations
            )
            lists = lists.chosen(confirmed)
        yield lists.parcels(np.full(len(lists.sizes), number), settled=True)


def _count_bucket(
    batches: Iterator[pa.RecordBatch], entries: EntrySpec, spare_first: bool
) -> Iterator[_RecordLists]:
    for is_confirmed, lists in _read_shuffle_blocks(batches, entries):
        if not is_confirmed:
            candidates, _, counts, is_after_first = _groups(
                lists.records, lists.owners, lists.keys, entries, 2
            )
            lists = lists.chosen(
                np.sort(candidates[is_after_first if spare_first else counts > 1])
            )
        yield lists


def _gather_by_document(
    batches: Iterator[pa.RecordBatch], record_dtype: np.dtype
) -> _RecordLists:
    """Merge blocks into one list per document. Merging incrementally limits memory use for heavily duplicated rows."""
    buffer, max_bytes = [], 2 * _BUCKET_BYTES
    for batch in batches:
        buffer.append(batch)
        if sum(blocks.nbytes for blocks in buffer) > max_bytes:
            merged = _merge_record_lists(
                _RecordLists.opened(pa.concat_batches(buffer), record_dtype)
            )
            buffer = [merged.parcels(0 * merged.sizes, settled=True).cast(batch.schema)]
            max_bytes = max(max_bytes, 2 * buffer[0].nbytes)
    return _merge_record_lists(
        _RecordLists.opened(pa.concat_batches(buffer), record_dtype)
    )


def _merge_record_lists(lists: _RecordLists) -> _RecordLists:
    lists = lists.take(np.lexsort(lists.keys))
    is_doc_start = run_start_mask(*lists.keys)
    doc_starts = np.flatnonzero(is_doc_start)
    owners = np.repeat(np.cumsum(is_doc_start) - 1, lists.sizes)
    names = lists.records.dtype.names
    records = lists.records.take(
        np.lexsort([*(lists.records[name] for name in reversed(names)), owners])
    )
    distinct = np.flatnonzero(
        run_start_mask(owners, *(records[name] for name in names))
    )
    sizes = np.bincount(owners[distinct], minlength=len(doc_starts)).astype(np.int32)
    totals = np.maximum.reduceat(lists.totals, doc_starts)
    return _RecordLists(
        *(key[doc_starts] for key in lists.keys), totals, sizes, records.take(distinct)
    )


def _groups(
    records: np.ndarray,
    owners: np.ndarray,
    keys: list[np.ndarray],
    entries: EntrySpec,
    least: int,
) -> tuple[np.ndarray, ...]:
    """Group entries by key, skipping most that occur fewer than ``least`` times.

    Returns each entry's index, its rank within its group, the group size, and whether it is positioned strictly after
    the group's first entry. A copy of the first entry from a duplicate row has the same position, so it is not.
    """
    indices = find_duplicate_candidates(records[entries.identity[0]], least)
    candidates = records.take(indices)
    group_keys = [candidates[name] for name in entries.identity]
    sort_keys = [key[owners[indices]] for key in keys] + [
        candidates[name] for name in entries.record.names[len(group_keys) :]
    ]
    order = np.lexsort((group_keys + sort_keys)[::-1])
    offsets = run_offsets(*(column[order] for column in group_keys))
    sizes = np.diff(offsets)
    group_starts = np.repeat(offsets[:-1], sizes)
    is_after_first = np.any(
        [column[order] != column[order[group_starts]] for column in sort_keys], axis=0
    )
    return (
        indices[order],
        np.arange(len(order)) - group_starts,
        np.repeat(sizes, sizes),
        is_after_first,
    )
