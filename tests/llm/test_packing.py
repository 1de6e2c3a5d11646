"""Tests for sequence packing in Hilbert curve order."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, pairwise, product

import numpy as np
import pytest

from shardfit.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_multiset,
    create_documents_df,
    generate_text,
)


def collect_sorted(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packs_edge_case_tokens_exactly_once_without_gaps(tokenizer, odd_docs):
    packed_df = pack_documents(odd_docs, length=100)
    pieces = collect_sorted(packed_df)
    reconstructed = []
    global_offsets = accumulate((piece.length for piece in pieces), initial=0)
    for piece, global_offset in zip(pieces, global_offsets):
        assert (
            divmod(global_offset, 100) == (piece.sequence_id, piece.offset)
            and 0 < piece.length <= 100 - piece.offset
        )
        reconstructed += [[piece.doc_id, piece.doc_tokens]] if piece.start == 0 else []
        assert piece.start == len(reconstructed[-1]) - 2
        reconstructed[-1] += np.frombuffer(piece.ids, "<u4").tolist()
    encoded = [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(reconstructed) == to_multiset(
        (doc_id, len(ids) + 1, *ids, 2) for doc_id, ids in encoded
    )

    sequences = sorted(assemble_sequences(packed_df, length=100, pad_id=7).collect())
    padding = np.full(100 - sequences[-1].n_tokens, 7, "<u4").tobytes()
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(piece.ids for piece in pieces) + padding
    )


def test_similar_documents_are_adjacent_regardless_of_partitioning(
    spark, tokenizer, configure
):
    languages = list(SYLLABLES)
    rows = [(k, generate_text(k, 200, languages[k % 4])) for k in range(240)]
    pieces = collect_sorted(pack_documents(create_documents_df(spark, rows)))
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )
    ordered_doc_ids = [piece.doc_id for piece in pieces if piece.start == 0]
    assert (
        np.mean([left % 4 == right % 4 for left, right in pairwise(ordered_doc_ids)])
        > 0.7
    )
    configure({"spark.sql.shuffle.partitions": 2})
    assert (
        collect_sorted(
            pack_documents(create_documents_df(spark, rows[::-1], partitions=2))
        )
        == pieces
    )


def test_order_matches_reference_projection(spark, tokenizer):
    def splitmix64(token):
        state = token + 0x9E3779B97F4A7C15
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            state = (state ^ state >> shift) * factor % 2**64
        return state

    def compute_curve_key(text):
        counts = Counter([*tokenizer.encode(text, add_special_tokens=False).ids, 2])
        vector = {
            splitmix64(token): math.sqrt(count / counts.total())
            for token, count in counts.items()
        }
        point = [
            sum(
                value if sign_bits >> axis & 1 else -value
                for sign_bits, value in vector.items()
            )
            for axis in range(4)
        ]
        return hilbert_keys(
            np.array([[int(32767 / (1 + math.exp(-1.7 * x)))] for x in point]), 15
        )[0]

    rows = [
        (k, generate_text(k % 50, 5 + k % 50, list(SYLLABLES)[k % 2]))
        for k in range(120)
    ]
    ordered_doc_ids = [
        piece.doc_id
        for piece in collect_sorted(
            pack_documents(create_documents_df(spark, rows), length=64)
        )
        if piece.start == 0
    ]
    assert ordered_doc_ids == [
        doc_id
        for _, doc_id in sorted(
            (compute_curve_key(text), doc_id) for doc_id, text in rows
        )
    ]


def test_handles_empty_input(tokenizer, no_docs):
    assert pack_documents(no_docs).collect() == []
