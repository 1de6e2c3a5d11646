"""Exact substring deduplication using per-shard suffix arrays, with all occurrences of a substring in one shard.

Every window of ``min_length`` bytes has an *anchor* (minimizer), the smallest hash among its short substrings, so
equal windows have equal anchors. Consecutive windows with the same anchor form a *segment*. A segment whose anchor
occurs only once in the corpus cannot contain a duplicate; the rest are partitioned into shards by anchor. In a shard's
suffix array, equal windows are runs of suffixes with a long common prefix. Hashes are only used for routing, so
collisions cannot change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    least,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shardfit.llm.arrays import (
    to_binary_array,
    byte_sizes,
    split_by_size,
    merge_intervals,
    sizes_to_offsets,
    rebatch_by_bytes,
    find_duplicate_candidates,
    run_offsets,
    span_indices,
    from_binary_array,
)
from shardfit.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    left_join_by_key,
    doc_key_exprs,
    text_or_empty,
)
from shardfit.llm.repeats import EntrySpec, find_repeats
from shardfit.llm.rolling import RollingHash
from shardfit.llm.spilling import SpillableArray, SpillManager
from shardfit.llm.staging import require_positive, self_cleaning, staged
from shardfit.llm.suffix_sorting import MAX_PREFIX, build_suffix_array
from shardfit.operators.lookups import broadcast_if_small

_SEGMENT_DTYPE = np.dtype([("anchor", "<u8"), ("start", "<i4"), ("windows", "<i4")])
_SEGMENT_SCHEMA = f"{KEY_SCHEMA}, start int, size int, anchor long, text binary"
_SEGMENT_KEY = ["anchor", "segment_print"]
_SEGMENT_KEY_DTYPE = np.dtype([("anchor", "<i8"), ("segment_print", "<i8")])
_INTERVALS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

# Bytes hashed per batch, small enough to fit in the CPU cache.
_HASH_BATCH_BYTES = 1 << 16


@dataclass(frozen=True)
class _SearchContext:
    min_length: int
    shard_bytes: int
    space: SpillManager


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = 200,
    shard_bytes: int = 3 << 20,
    memory_bytes: int = 128 << 20,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries and are computed on the original input. Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal
    half-open byte intervals), ``kept_bytes``, and ``kept_text``, in which a partially removed character becomes U+FFFD.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. IDs are ignored, so they may be
    null or non-unique; identical rows count as duplicates. Other columns pass through, and empty input produces empty
    output.

    :param shard_bytes: target bytes of text per suffix array. Small shards are fastest, as they fit in the CPU cache.
    :param memory_bytes: memory budget for sorting a shard. May be far smaller than a shard; the rest spills to disk.
    """
    require_positive(
        min_length=min_length, shard_bytes=shard_bytes, memory_bytes=memory_bytes
    )
    if min_length > MAX_PREFIX:
        raise ValueError(f"min_length must be at most {MAX_PREFIX}, got {min_length}")

    @arrow_udf("removed array<struct<start: long, stop: long>>, shortened binary")
    def remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        removed = [[]] * len(texts)
        deduped = [None] * len(texts)
        for row in np.flatnonzero(repeats.is_valid()):
            run_starts, run_stops = (
                field.to_numpy() for field in repeats[row].values.flatten()
            )
            starts, ends = (
                bounds.tolist()
                for bounds in merge_intervals(run_starts, run_stops + min_length - 1)
            )
            text = texts[row].as_py()
            removed[row] = list(zip(starts, ends))
            deduped[row] = b"".join(
                text[begin:end] for begin, end in zip([0, *ends], [*starts, len(text)])
            )
        columns = [pa.array(removed, _INTERVALS_TYPE), pa.array(deduped, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["removed", "shortened"])

    text_bytes = text_or_empty().cast("binary")
    search = _SearchContext(min_length, shard_bytes, SpillManager(memory_bytes))
    repeats_df = _find_repeats_by_document(
        docs.select(*doc_key_exprs(), text_bytes.alias("text")), search
    )
    result = remove_spans(when(col("removed").isNotNull(), text_bytes), "removed")
    kept_bytes = coalesce(result["shortened"], text_bytes)
    return left_join_by_key(docs, repeats_df).withColumns(
        {
            "n_bytes": length(text_bytes).cast("long"),
            "n_removed": (length(text_bytes) - length(kept_bytes)).cast("long"),
            "removed": result["removed"],
            "kept_bytes": kept_bytes,
            "kept_text": make_valid_utf8(kept_bytes.cast("string")),
        }
    )


@self_cleaning
def _find_repeats_by_document(strings: DataFrame, search: _SearchContext) -> DataFrame:
    anchor_length = max(search.min_length // 4, min(search.min_length, 16))
    runs_df = _repeated_windows(strings, anchor_length, search)
    return runs_df.groupBy(KEY_COLUMNS).agg(
        sort_array(collect_set(struct("first", "stop"))).alias("removed")
    )


def _repeated_windows(
    strings: DataFrame, anchor_length: int, search: _SearchContext
) -> DataFrame:
    """Return rows of a key and a half-open range [``first``, ``stop``) of offsets at which repeated windows start."""
    segments_df = staged(
        _extract_candidate_segments(strings, anchor_length, search.min_length)
    )
    distinct_df = staged(
        segments_df.groupBy(*_SEGMENT_KEY, "size", "text").agg(
            F.count("*").alias("copies")
        )
    )
    anchor_stats_df = distinct_df.groupBy("anchor").agg(
        F.sum("size").alias("load"), F.count("*").alias("variants")
    )
    is_splittable = (col("variants") > 1) & lit(anchor_length < search.min_length)
    is_skewed = is_splittable & (col("load") > search.shard_bytes // 2)
    total_bytes, num_skewed = anchor_stats_df.agg(
        F.sum(when(~is_skewed, col("load"))), count_if(is_skewed)
    ).first()
    if num_skewed:
        # A phrase that occurs in many contexts would skew its shard. Re-anchor on whole windows to spread its segments.
        skewed_anchors_df = broadcast_if_small(
            staged(anchor_stats_df.where(is_skewed).select("anchor")), 1, num_skewed
        )
        capped_copies = explode(
            array_repeat("text", least("copies", lit(2)).cast("int"))
        )
        skewed_df = (
            distinct_df.join(skewed_anchors_df, "anchor")
            .select(*_SEGMENT_KEY, capped_copies)
            .toDF(*KEY_COLUMNS, "text")
        )
        skewed_runs_df = _repeated_windows(skewed_df, search.min_length, search)
        runs_df = _suffix_sort_shards(
            distinct_df.join(skewed_anchors_df, "anchor", "left_anti"),
            total_bytes or 0,
            search,
        ).union(skewed_runs_df)
    else:
        runs_df = _suffix_sort_shards(distinct_df, total_bytes or 0, search)
    joined_df = segments_df.drop("text").join(runs_df, _SEGMENT_KEY)
    return joined_df.select(
        *KEY_COLUMNS,
        *((col("start") + col(name)).alias(name) for name in ("first", "stop")),
    )


def _extract_candidate_segments(
    strings: DataFrame, anchor_length: int, min_length: int
) -> DataFrame:
    """Extract the segments whose anchor occurs more than once."""
    hasher = RollingHash()
    hashes_per_window = min_length - anchor_length + 1

    def segment_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = [
            (start, texts.slice(start, count))
            for start, count in split_by_size(byte_sizes(texts), _HASH_BATCH_BYTES)
        ]
        results = [
            (start, *_extract_segments(chunk, hasher, anchor_length, min_length))
            for start, chunk in chunks
        ]
        return np.concatenate(
            [start + row_ids for start, row_ids, _ in results]
        ), np.concatenate([result[2] for result in results])

    def extract_segment_text(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            data, offsets = from_binary_array(batch["text"], np.uint8)
            all_segments, segment_offsets = from_binary_array(
                batch["repeats"], _SEGMENT_DTYPE
            )
            all_row_ids = np.repeat(np.arange(len(batch)), np.diff(segment_offsets))
            for start, count in split_by_size(
                all_segments["windows"] + min_length, 16 * _HASH_BATCH_BYTES
            ):
                row_ids, segments = (
                    all_row_ids[start : start + count],
                    all_segments[start : start + count],
                )
                sizes = segments["windows"] + min_length - 1
                text = to_binary_array(
                    data.take(
                        span_indices(offsets[row_ids] + segments["start"], sizes)
                    ),
                    sizes_to_offsets(sizes),
                )
                keys = [batch[name].take(row_ids) for name in KEY_COLUMNS]
                columns = [
                    *keys,
                    segments["start"],
                    sizes,
                    segments["anchor"].astype(np.int64),
                    text,
                ]
                yield pa.record_batch(
                    columns, [*KEY_COLUMNS, "start", "size", "anchor", "text"]
                )

    entry_spec = EntrySpec(
        segment_texts,
        _SEGMENT_DTYPE,
        identity=("anchor",),
        reported=_SEGMENT_DTYPE.names,
        per_byte=2 / (hashes_per_window + 1),
    )
    repeats_df = find_repeats(strings, entry_spec).where(length("repeats") > 0)
    return (
        strings.join(repeats_df, KEY_COLUMNS)
        .mapInArrow(extract_segment_text, _SEGMENT_SCHEMA)
        .withColumn("segment_print", xxhash64("text"))
    )


def _extract_segments(
    texts: pa.Array, hasher: RollingHash, anchor_length: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binary_array(texts, np.uint8)
    anchors = hashes = hasher.of_windows(data, anchor_length)
    width = 1
    hashes_per_window = min_length - anchor_length + 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step
    ends = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([run_offsets(anchors), offsets, ends]))
    row_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    # Periodic text has long runs of one anchor. Fixed-length splits give identical segments, which are sorted once.
    segment_counts = np.where(
        boundaries[:-1] < ends[row_ids], -(-np.diff(boundaries) // hashes_per_window), 0
    )
    starts = np.repeat(
        boundaries[:-1], segment_counts
    ) + hashes_per_window * span_indices(0 * segment_counts, segment_counts)
    row_ids = np.repeat(row_ids, segment_counts)
    segments = np.empty(len(starts), _SEGMENT_DTYPE)
    segments["anchor"], segments["start"] = anchors[starts], starts - offsets[row_ids]
    segments["windows"] = np.minimum(
        np.repeat(boundaries[1:], segment_counts) - starts, hashes_per_window
    )
    # A window can repeat within a single segment. Its anchor then occurs there twice, so emit the segment twice.
    candidate_hashes = hashes[hashes <= segments["anchor"].max(initial=0)]
    repeat_counts = 1 + np.isin(
        segments["anchor"],
        candidate_hashes[find_duplicate_candidates(candidate_hashes)],
    )
    return np.repeat(row_ids, repeat_counts), np.repeat(segments, repeat_counts)


def _suffix_sort_shards(
    segments_df: DataFrame, total_bytes: int, search: _SearchContext
) -> DataFrame:
    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_repeats_in_shard(batches, search)

    sharded_df = segments_df.repartition(
        max(1, math.ceil(total_bytes / search.shard_bytes)), "anchor"
    )
    return staged(
        sharded_df.mapInArrow(
            sort_shard, "anchor long, segment_print long, first long, stop long"
        )
    )


def _mark_repeats(
    text: np.ndarray, copies: np.ndarray, search: _SearchContext
) -> np.ndarray:
    """Return a boolean mask of the positions at which a repeated window starts.

    Suffixes that start with the same window form a group in the suffix array. Those whose window crosses a segment
    boundary are ignored. The last valid suffix is carried over to the next block.
    """
    suffix_array, lcp = build_suffix_array(text, 258, search.min_length, search.space)
    is_repeated = search.space.zeros(len(text), bool)
    positions = np.zeros(1, np.int64)
    groups = np.full(1, -1)
    group_offset = 0
    for start, stop in search.space.blocks(0, len(text)):
        block = suffix_array[start:stop]
        all_groups = group_offset + np.cumsum(lcp[start:stop] < search.min_length)
        counts = copies.take(block)
        group_offset = all_groups[-1]
        valid = np.flatnonzero(counts)
        positions = np.append(positions[-1], block[valid])
        groups = np.append(groups[-1], all_groups[valid])
        same_group = groups[1:] == groups[:-1]
        is_repeated[positions[1:][same_group | (counts[valid] > 1)]] = is_repeated[
            positions[:-1][same_group]
        ] = True
    return is_repeated


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], search: _SearchContext
) -> Iterator[pa.RecordBatch]:
    text, copies, segment_starts, segment_keys = _spool_shard(batches, search)
    is_repeated = _mark_repeats(text, copies, search)
    for start, stop in search.space.blocks(0, len(text)):
        boundaries = start + np.flatnonzero(
            np.diff(is_repeated[start:stop], prepend=False, append=False)
        )
        run_starts = boundaries[::2]
        run_stops = boundaries[1::2]
        segment_ids = np.searchsorted(segment_starts, run_starts, "right") - 1
        columns = {
            "first": run_starts - segment_starts[segment_ids],
            "stop": run_stops - segment_starts[segment_ids],
        }
        yield pa.record_batch(
            {name: segment_keys[name][segment_ids] for name in _SEGMENT_KEY} | columns
        )


def _spool_shard(
    batches: Iterator[pa.RecordBatch], search: _SearchContext
) -> list[np.ndarray]:
    """Concatenate a shard's segments, adding 2 to each byte, with a separator (1) after each and a final sentinel (0).

    Also returns, for each position, its segment's copy count capped at 2 (0 if the window would cross the segment
    boundary), and the start offset and key of each segment.
    """
    text, copies, segment_starts, segment_keys = (
        SpillableArray(search.space, dtype)
        for dtype in (np.uint16, np.uint8, np.int64, _SEGMENT_KEY_DTYPE)
    )
    total_length = 0
    for batch in rebatch_by_bytes(batches, search.space.block):
        data, offsets = from_binary_array(batch["text"], np.uint8)
        text.append(np.insert(data.astype(np.uint16) + 2, offsets[1:], 1))
        counts = np.column_stack(
            [np.minimum(batch["copies"], 2), np.zeros(len(batch))]
        ).astype(np.uint8)
        run_lengths = np.column_stack(
            [
                np.diff(offsets) - search.min_length + 1,
                np.full(len(batch), search.min_length),
            ]
        )
        copies.append(np.repeat(counts.ravel(), run_lengths.ravel()))
        segment_starts.append(total_length + offsets[:-1] + np.arange(len(batch)))
        segment_keys.append(
            np.column_stack([batch[name] for name in _SEGMENT_KEY]).view(
                _SEGMENT_KEY_DTYPE
            )
        )
        total_length += len(data) + len(batch)
    text.append(np.zeros(1))
    copies.append(np.zeros(1))
    return [array.finish() for array in (text, copies, segment_starts, segment_keys)]
