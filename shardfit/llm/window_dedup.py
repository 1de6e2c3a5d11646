"""Substring deduplication: remove all but the first occurrence of each word window (n-gram)."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from shardfit.llm.arrays import (
    WordBatch,
    merge_intervals,
    string_hashes,
    from_binary_array,
)
from shardfit.llm.documents import left_join_by_key, select_keyed_texts, text_or_empty
from shardfit.llm.repeats import EntrySpec, find_repeats
from shardfit.llm.rolling import BASES, RollingHash
from shardfit.llm.staging import require_positive

_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("check", "<u8"), ("start", "<i4")])
_WORD_PATTERN = re.compile(rb"\S+")
_INTERVALS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_repeated_windows(
    docs: DataFrame, width: int = 20, waves: int = 2
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Each window gets two independent 64-bit
    Rabin-Karp hashes, counted over the corpus in ``waves`` passes (see :mod:`~shardfit.llm.repeats`). All occurrences
    but the first are flagged against the original input, and flagged windows are merged into maximal intervals.

    Adds ``n_words``, ``n_removed``, ``removed`` (half-open intervals of word positions) and ``kept_text``. Retained
    spans keep their whitespace; a removed span between them becomes a newline if it contained one, otherwise a space.

    Null, empty and short texts are unchanged. Occurrences are ordered by ``doc_id`` (nulls last), then by start
    position. Rows with the same id and text do not count as duplicates of each other, so they get the same result.
    Other columns pass through, and empty input stays empty.
    """
    require_positive(width=width, waves=waves)
    hashers = [RollingHash(base) for base in BASES]

    def hash_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts)
        doc_indices, window_starts = words.windows(width)
        records = np.empty(len(doc_indices), _WINDOW_DTYPE)
        for field, hasher, word_hashes in zip(
            ("hash", "check"), hashers, string_hashes(words.vocabulary), strict=True
        ):
            records[field] = hasher.of_windows(
                word_hashes.take(words.codes), width
            ).take(window_starts)
        records["start"] = window_starts - words.offsets[doc_indices]
        return doc_indices, records

    @arrow_udf(
        "n_words long, n_removed long, removed array<struct<start: long, stop: long>>, shortened binary"
    )
    def remove_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        repeat_starts, offsets = from_binary_array(repeats.fill_null(b""), np.int32)
        rows = zip(
            texts.cast(pa.large_binary()),
            np.split(repeat_starts, offsets[1:-1]),
            strict=True,
        )
        n_words, n_removed, removed, deduped = zip(
            *(_remove_windows(text.as_py(), starts, width) for text, starts in rows)
        )
        columns = [
            n_words,
            n_removed,
            pa.array(removed, _INTERVALS_TYPE),
            pa.array(deduped, pa.binary()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "n_removed", "removed", "shortened"]
        )

    entry_spec = EntrySpec(
        hash_windows,
        _WINDOW_DTYPE,
        identity=("hash", "check"),
        reported=("start",),
        per_byte=1 / 6,
    )
    repeats = find_repeats(
        select_keyed_texts(docs), entry_spec, spare_first=True, waves=waves
    )
    flagged_df = (
        repeats.where(length("repeats") > 0)
        .drop("n_entries")
        .withColumnRenamed("repeats", "removed")
    )
    result = remove_repeats(text_or_empty(), "removed")
    new_cols = {name: result[name] for name in ("n_words", "n_removed", "removed")}
    new_cols["kept_text"] = coalesce(result["shortened"].cast("string"), "text")
    return left_join_by_key(docs, flagged_df).withColumns(new_cols)


def _remove_windows(
    text: bytes, repeat_starts: np.ndarray, width: int
) -> tuple[int, int, list[tuple[int, int]], bytes | None]:
    if not len(repeat_starts):
        return len(text.split()), 0, [], None
    word_spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
    starts, stops = (
        bounds.tolist()
        for bounds in merge_intervals(repeat_starts, repeat_starts + width)
    )
    gaps = zip([0, *stops], [*starts, len(word_spans)])
    retained_spans = [
        (word_spans[start][0], word_spans[stop - 1][1])
        for start, stop in gaps
        if start < stop
    ]
    separators = [
        b"\n" if b"\n" in text[end:begin] else b" "
        for (_, end), (begin, _) in pairwise(retained_spans)
    ]
    deduped = b"".join(
        sep + text[begin:end]
        for sep, (begin, end) in zip([b"", *separators], retained_spans)
    )
    return len(word_spans), sum(stops) - sum(starts), list(zip(starts, stops)), deduped
