"""Tests for induced suffix sorting and byte-level substring deduplication."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shardfit.llm import suffix_dedup
from shardfit.llm.spilling import MonotoneQueue, SpillManager
from shardfit.llm.suffix_dedup import remove_repeated_strings
from shardfit.llm.suffix_sorting import build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_input,
    to_multiset,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def assert_matches_brute_force(result_df, rows, min_length):
    expected = brute_force.deduplicate_bytes([row[1] for row in rows], min_length)
    actual = result_df.select(
        "doc_id", "n_bytes", "n_removed", "kept_bytes", "removed"
    ).collect()
    assert to_multiset(
        (row.doc_id, bytes(row.kept_bytes), *map(tuple, row.removed)) for row in actual
    ) == to_multiset(
        (row[0], kept_bytes, *removed_spans)
        for row, (kept_bytes, removed_spans) in zip(rows, expected, strict=True)
    )
    for row in actual:
        assert (
            row.n_removed
            == row.n_bytes - len(row.kept_bytes)
            == sum(stop - start for start, stop in row.removed)
        )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    unit=st.sampled_from([2, 3, 40]).flatmap(
        lambda max_symbol: st.lists(st.integers(1, max_symbol), max_size=60)
    ),
    repeats=st.integers(1, 4),
    cap=st.integers(1, 40),
    memory=st.sampled_from([256, 1 << 15, 1 << 27]),
)
def test_suffix_and_lcp_arrays_match_brute_force(unit, repeats, cap, memory):
    text = [*unit * repeats, 0]
    suffix_array, lcp_array = build_suffix_array(
        np.array(text, np.uint16), 41, cap, SpillManager(memory)
    )
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert suffix_array.tolist() == [len(text) - len(suffix) for suffix in suffixes]
    assert lcp_array.tolist() == [
        min(len(os.path.commonprefix(pair)), cap)
        for pair in zip([[], *suffixes], suffixes)
    ]


def test_sorting_respects_memory_budget_smaller_than_its_arrays():
    rng = np.random.default_rng(0)
    text = np.append(np.tile(rng.integers(1, 5, 100_000), 3), 0).astype(np.uint16)
    expected = build_suffix_array(text, 5, 200, SpillManager())
    tracemalloc.start()
    actual = build_suffix_array(text, 5, 200, SpillManager(4 << 20))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 << 20
    assert all(map(np.array_equal, actual, expected))


def test_queue_spills_and_preserves_insertion_order():
    queue = MonotoneQueue(SpillManager(64), np.array([0, 1, 2]))
    for start in range(0, 40, 4):
        queue.push(np.array([0, 0, 1, 1]), np.arange(start, start + 4))
    assert queue.file.tell() == 40 * 8
    popped = np.concatenate([items for items, _ in queue.drain()]).tolist()
    assert popped == sorted(range(40), key=lambda item: item % 4 // 2)


def test_edge_cases_and_injected_duplicates_match_brute_force(spark):
    passage = generate_text(20, 60)
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"<{passage[:200]}>"),
        (21, f"[{passage[:200]}]"),
        (22, f"({passage[:199]})"),
        (23, f"{generate_text(23, 50, 'dd')} and again {generate_text(23, 50, 'dd')}"),
        (24, "a" * 200),
        (25, "b" * 201),
        (26, "xyz" * 3000),
        (27, generate_text(27, 300)),
        (28, replace_random_words(generate_text(27, 300), 1, 3)),
        (29, passage[200:300]),
        (30, passage[300:]),
        (31, passage[200:]),
    ]
    docs_df = create_documents_df(spark, rows, clashing=True)
    result_df = remove_repeated_strings(docs_df)
    assert_matches_brute_force(result_df, rows, 200)
    assert_preserves_input(
        result_df, docs_df, "n_bytes", "n_removed", "removed", "kept_bytes", "kept_text"
    )


def test_frequent_phrase_is_distributed_across_small_shards(spark, monkeypatch):
    rng = random.Random(3)
    phrase = "the very same old phrase"
    window_lengths = []
    original_search = suffix_dedup._repeated_windows
    monkeypatch.setattr(
        suffix_dedup,
        "_repeated_windows",
        lambda *args: window_lengths.append(args[1]) or original_search(*args),
    )
    texts = [
        phrase.join("".join(rng.choices("aé", k=9)) for _ in range(2))
        for _ in range(150)
    ]
    rows = list(enumerate(texts + texts[:3]))
    result_df = remove_repeated_strings(
        create_documents_df(spark, rows),
        min_length=36,
        shard_bytes=6000,
        memory_bytes=1 << 19,
    )
    assert_matches_brute_force(result_df, rows, 36)
    assert window_lengths == [16, 36]


def test_empty_input(no_docs):
    assert remove_repeated_strings(no_docs).collect() == []


@pytest.mark.parametrize("length", [0, 1 << 16])
def test_rejects_out_of_range_min_length(no_docs, length):
    with pytest.raises(ValueError, match="min_length"):
        remove_repeated_strings(no_docs, length)
