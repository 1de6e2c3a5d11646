"""Tests for tokenization, Re-Pair grammar compression and token file I/O."""

from __future__ import annotations

import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shardfit.llm import tokens
from shardfit.llm.grammar import Grammar
from shardfit.llm.token_files import read_token_files, write_token_files
from shardfit.llm.tokens import Encoding, WordwiseEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
)

FRAGMENTS = [
    *"aZéÉßÿ.,'1 \n\x0b\x1c\x85 ́̌JİΣ日😀",
    "'s",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoding().encoder()


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, encoder.end_id]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert isinstance(encoder, WordwiseEncoder)
    assert_matches_tokenizer(encoder, tokenizer, texts)


def test_full_word_cache_stops_growing(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 0)
    initial_cache_size = len(encoder.known_words)
    assert_matches_tokenizer(
        encoder,
        tokenizer,
        [generate_text(1, 200, "cc").title(), generate_text(2, 50, "dd")],
    )
    assert len(encoder.known_words) == initial_cache_size


def test_other_tokenizers_use_full_text_encoding(tokenizer):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert_matches_tokenizer(
        Encoding(path, end_id=70_000).encoder(),
        Tokenizer.from_file(path),
        ["Two  Spaces,\n", ""],
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 2, 7, 70_000]), min_size=1, max_size=50),
    st.integers(1, 40),
    st.data(),
)
def test_grammar_supports_random_access_reads(unit, repeats, data):
    ids = np.array(unit * repeats, np.uint32)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert Grammar.of(ids).read(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("distinct", [500, 90_000])
def test_repeated_sequences_compress_to_nested_rules(distinct):
    ids = np.tile(np.random.default_rng(0).integers(distinct, size=distinct), 8)
    grammar = Grammar.of(ids)
    assert (
        len(grammar.sequence) + len(grammar.rules) < len(ids) / 3
        and grammar.lengths.max() > 16
    )
    assert all(
        np.array_equal(grammar.read(start, start + 999), ids[start : start + 999])
        for start in (0, 1234, len(ids) - 999)
    )


def test_symbol_dtype_widens_to_fit_rule_ids():
    ids = np.tile(np.random.default_rng(0).integers(20_000, size=120_000), 6)
    grammar = Grammar.of(ids)
    assert (
        len(grammar.terminals) + len(grammar.lengths) > 100_000
        and len(grammar.sequence) < len(ids) / 20
    )
    assert grammar.rules.dtype == grammar.sequence.dtype and np.array_equal(
        grammar.read(0, len(ids)), ids
    )
    assert Grammar.of(ids[:1000]).sequence.itemsize == 2


def test_most_frequent_overlapping_pair_is_replaced_first():
    grammar = Grammar.of(
        np.array(
            [
                token_id
                for k in range(10, 19)
                for token_id in ((1, 2, 3, k) if k < 14 else (2, 3, k))
            ]
        )
    )
    assert grammar.terminals[grammar.rules[:2]].tolist() == [2, 3]


def test_edge_case_rows_round_trip_across_shards(spark, tokenizer, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((k, generate_text(k % 50, 30)) for k in range(400, 100, -1)),
    ]
    write_token_files(
        create_documents_df(spark, rows, clashing=True),
        f"{tmp_path}/tokens",
        shard_bytes=5000,
    )
    loaded_rows = sorted(
        read_token_files(spark, f"{tmp_path}/tokens").collect(),
        key=lambda row: row.start,
    )
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in loaded_rows
    ) == to_multiset(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text, *_ in rows
    )
    assert [row.doc_id for row in loaded_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in loaded_rows] == list(
        accumulate((row.n_tokens for row in loaded_rows[:-1]), initial=0)
    )

    requested_ids = [9, 150, 151, 153, 999]
    filtered_rows = read_token_files(
        spark, f"{tmp_path}/tokens", requested_ids
    ).collect()
    assert sorted(filtered_rows) == [
        row for row in loaded_rows if row.doc_id in requested_ids
    ]


def test_empty_input(spark, tokenizer, no_docs, tmp_path):
    write_token_files(no_docs, f"{tmp_path}/tokens")
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []
