"""Tests for word-level sliding window deduplication."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from shardfit.llm import repeats
from shardfit.llm.rolling import RollingHash
from shardfit.llm.window_dedup import remove_repeated_windows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_input,
    to_multiset,
    create_documents_df,
    generate_text,
)


def test_rolling_hash_is_position_independent():
    values = np.array([7, 2**64 - 1, 3, 9, 7, 2**64 - 1, 3], np.uint64)
    hasher = RollingHash()
    expected = [
        sum(int(values[start + k]) * hasher.base ** (k + 1) for k in range(3)) % 2**64
        for start in range(5)
    ]
    assert hasher.of_windows(values, 3).tolist() == expected
    assert hasher.of_ranges(values, np.arange(5), np.arange(3, 8)).tolist() == expected


def test_hot_hash_is_shuffled_to_its_bucket_only_twice_per_batch():
    record_dtype = np.dtype([("hash", "<u8")])
    entry_spec = repeats.EntrySpec(
        lambda texts: (np.arange(500), np.ones(500, record_dtype)),
        record_dtype,
        ("hash",),
        ("hash",),
        1.0,
    )
    batch = pa.record_batch(
        {"doc_rank": np.arange(500), "doc_print": np.arange(500), "text": ["x"] * 500}
    )
    resolved_blocks, pending_blocks = repeats._build_shuffle_blocks(
        batch, entry_spec, buckets=4, wave=0, waves=1
    )
    assert [
        len(blocks["records"][0].as_py()) // 8
        for blocks in (resolved_blocks, pending_blocks)
    ] == [498, 2]


def test_hot_bucket_memory_is_independent_of_corpus_size(monkeypatch):
    record_dtype = np.dtype([("hash", "<u8")])
    buffer_sizes = []
    original_groups = repeats._groups
    entry_spec = repeats.EntrySpec(
        lambda texts: (np.arange(2), np.ones(2, record_dtype)),
        record_dtype,
        ("hash",),
        ("hash",),
        1.0,
    )
    monkeypatch.setattr(repeats, "_BUCKET_BYTES", 500)
    monkeypatch.setattr(
        repeats,
        "_groups",
        lambda records, *args: buffer_sizes.append(len(records))
        or original_groups(records, *args),
    )

    def measure_peak_buffer_size(num_docs):
        pairs = np.random.default_rng(0).permutation(num_docs).reshape(-1, 2)
        batches = (
            pa.record_batch({"doc_rank": pair, "doc_print": pair, "text": ["x"] * 2})
            for pair in pairs
        )
        shuffle_blocks = (
            block
            for batch in batches
            for block in repeats._build_shuffle_blocks(
                batch, entry_spec, 1, wave=0, waves=1
            )
        )
        duplicates = repeats._count_bucket(shuffle_blocks, entry_spec, spare_first=True)
        assert sorted(
            np.concatenate([part.doc_rank[part.owners] for part in duplicates])
        ) == list(range(1, num_docs))
        return max(buffer_sizes)

    assert measure_peak_buffer_size(200) == measure_peak_buffer_size(2000) < 60


@pytest.mark.parametrize("fan_out", [3, 6])
def test_multistage_shuffle_matches_brute_force(spark, monkeypatch, fan_out):
    recorded_widths = []
    original_range_widths = repeats._range_widths
    monkeypatch.setattr(repeats, "_BUCKET_BYTES", 2000)
    monkeypatch.setattr(repeats, "_FAN_OUT", fan_out)
    monkeypatch.setattr(
        repeats,
        "_range_widths",
        lambda buckets: recorded_widths.append(original_range_widths(buckets))
        or recorded_widths[-1],
    )
    texts = {
        k: f"{generate_text(k % 70, 30)} one hot window {generate_text(-k, 10)}"
        for k in range(100)
    }
    rows = remove_repeated_windows(
        create_documents_df(spark, texts.items(), partitions=7), width=3, waves=1
    ).collect()
    actual = {
        row.doc_id: (
            brute_force.split_words(row.kept_text),
            list(map(tuple, row.removed)),
        )
        for row in rows
    }
    assert actual == brute_force.repeated_words(texts, 3) and len(
        recorded_widths[-1]
    ) == (3 if fan_out == 3 else 2)


@pytest.mark.parametrize(
    ("asked", "expected"), [(1, [1, 1, 2]), (2, [2, 3, 4]), (4, [4, 6, 8])]
)
def test_larger_corpus_requires_more_passes(asked, expected):
    assert [
        repeats._required_passes(asked, num_buckets)
        for num_buckets in (100, 6000, 1_000_000)
    ] == expected


def test_records_for_same_document_are_merged_incrementally(monkeypatch):
    monkeypatch.setattr(repeats, "_BUCKET_BYTES", 10)
    record_dtype = np.dtype([("start", "<i4")])
    zeros = np.zeros(2, np.int64)
    starts = [np.array([9, k % 3]).astype(record_dtype) for k in range(50)]
    record_lists = [
        repeats._RecordLists.of([zeros, zeros], zeros, records, np.array([0, 2]))
        for records in starts
    ]
    merged = repeats._gather_by_document(
        (record_list.parcels(zeros[:1], settled=True) for record_list in record_lists),
        record_dtype,
    )
    assert merged.records["start"].tolist() == [0, 1, 2, 9]


@pytest.mark.parametrize(("width", "waves"), [(4, 3), (1, 1)])
def test_matches_brute_force(spark, width, waves):
    rng = random.Random(width)
    texts = {
        rng.randrange(-999, 999): "".join(
            rng.choices("ab A  \n\t", k=rng.randrange(90))
        )
        for _ in range(200)
    }
    rows = remove_repeated_windows(
        create_documents_df(spark, texts.items()), width, waves
    ).collect()
    actual = {
        row.doc_id: (
            brute_force.split_words(row.kept_text),
            list(map(tuple, row.removed)),
        )
        for row in rows
    }
    assert actual == brute_force.repeated_words(texts, width)
    assert all(
        row.n_words - row.n_removed == len(actual[row.doc_id][0]) for row in rows
    )


def test_handles_edge_cases_and_preserves_whitespace(spark):
    passage = " ".join(generate_text(20, 20).split())
    cases = {
        20: (f"  first {passage}\n", f"  first {passage}\n"),
        21: (f"Up\tone  {passage} down\n\ntwo", "Up\tone down\n\ntwo"),
        22: (f"left\n{passage} {passage} right", "left\nright"),
        23: (passage.rpartition(" ")[0], passage.rpartition(" ")[0]),
        24: (passage.upper(), passage.upper()),
        25: ("la " * 30, "la"),
    }
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *((doc_id, text) for doc_id, (text, _) in cases.items())],
        clashing=True,
    )
    result_df = remove_repeated_windows(docs_df)
    unchanged = [row[:2] for row in EDGE_CASE_ROWS if row[0] != 2**62]
    expected = [
        *unchanged,
        (2**62, ""),
        *((doc_id, expected_text) for doc_id, (_, expected_text) in cases.items()),
    ]
    assert to_multiset(
        result_df.select("doc_id", "kept_text").collect()
    ) == to_multiset(expected)
    assert_preserves_input(
        result_df, docs_df, "n_words", "n_removed", "removed", "kept_text"
    )


def test_empty_input(no_docs):
    assert remove_repeated_windows(no_docs).collect() == []
