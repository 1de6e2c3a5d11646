"""Tests for the built-in corpus jobs on the sample tables, checked against independently computed results."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from shardfit.llm import jobs
from tests.llm import brute_force
from tests.llm.corpora import to_multiset
from tests.support import stored


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in stored.table(sample_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def ids(texts, tokenizer):
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    return {
        doc_id: np.array([*token_ids, 2], "<u4")
        for doc_id, token_ids in encoded.items()
    }


def bigint_schema(names):
    return ", ".join(f"{name} bigint" for name in names.split())


def collect_rows(result, schema_prefix):
    assert ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes).startswith(
        schema_prefix
    )
    return result.collect()


def test_suffix_array_dedup(spark, sample_dir, texts):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    expected = zip(
        texts.items(),
        brute_force.deduplicate_bytes(list(texts.values()), 200),
        strict=True,
    )
    assert to_multiset(
        collect_rows(jobs.suffix_array_dedup(spark, sample_dir), schema)
    ) == to_multiset(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in expected
    )


def test_substring_dedup(spark, sample_dir, texts):
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    assert to_multiset(
        collect_rows(jobs.substring_dedup(spark, sample_dir), schema)
    ) == to_multiset(
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(kept_words),
            sha256(b" ".join(kept_words)).hexdigest(),
        )
        for doc_id, (kept_words, _) in brute_force.repeated_words(texts, 20).items()
    )


def test_jaccard_components(spark, sample_dir, texts):
    rows = collect_rows(
        jobs.jaccard_components(spark, sample_dir),
        "doc_id bigint, n_shingles bigint, component_id bigint",
    )
    assert to_multiset(rows) == to_multiset(
        (doc_id, *group) for doc_id, group in brute_force.jaccard_groups(texts).items()
    )


def test_compression_quality(spark, sample_dir, texts):
    counts_schema = bigint_schema(
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words"
    )
    rows = collect_rows(
        jobs.compression_quality(spark, sample_dir),
        f"{counts_schema}, base_failed boolean, kept boolean",
    )
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        (k, *brute_force.quality_counts(text)) for k, text in texts.items()
    )
    high_quality_ids = {
        row["doc_id"] for row in stored.table(sample_dir, "labels") if row["quality"]
    }
    assert all(
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    )


def test_language_id(spark, sample_dir):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = collect_rows(jobs.language_id(spark, sample_dir), schema)
    languages = {
        row["doc_id"]: row["lang"] for row in stored.table(sample_dir, "documents")
    }
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (k, crc32(str(k).encode()) % 4 == 2) for k in languages
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_stratified_shards(spark, sample_dir, texts):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    rows = collect_rows(jobs.stratified_shards(spark, sample_dir), schema)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (k, len(data) + 1, crc32(data), "rows") for k, data in encoded.items()
    )
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_grammar_token_files(spark, sample_dir, ids):
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    starts = accumulate(map(len, ids.values()), initial=0)
    assert to_multiset(
        collect_rows(jobs.grammar_token_files(spark, sample_dir), schema)
    ) == to_multiset(
        (doc_id, start, len(token_ids), crc32(token_ids))
        for (doc_id, token_ids), start in zip(ids.items(), starts)
    )


def test_hilbert_packing(spark, sample_dir, ids):
    schema = bigint_schema(
        "doc_id start length ids_crc32 doc_tokens sequence_id offset"
    )
    rows = collect_rows(jobs.hilbert_packing(spark, sample_dir), schema)
    total_tokens = sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert (sum(row.length for row in rows), max(row.sequence_id for row in rows)) == (
        total_tokens,
        (total_tokens - 1) // 4096,
    )


def test_license_scan(spark, sample_dir, texts):
    license_phrases = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General",
        "mit": "MIT License",
    }
    license_phrases["proprietary"] = "All rights reserved"
    assert {
        row.doc_id: row.licenses
        for row in jobs.license_scan(spark, sample_dir).collect()
    } == {
        doc_id: [family for family, phrase in license_phrases.items() if phrase in text]
        for doc_id, text in texts.items()
    }


def test_benchmark_contamination(spark, sample_dir, texts):
    items = stored.table(sample_dir, "benchmark")
    assert {
        row.doc_id: row.item_ids
        for row in jobs.benchmark_contamination(spark, sample_dir).collect()
    } == {
        doc_id: sorted(item["item_id"] for item in items if item["text"] in text)
        for doc_id, text in texts.items()
    }


def test_url_verdicts(spark, sample_dir):
    rules = [("org", "/", "allow"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    rules += [("example.org", "/es/", "block"), ("example.org", "/en/1", "block")]
    schema = "page_id bigint, host string, path string, rule string, verdict string"
    rows = collect_rows(jobs.url_verdicts(spark, sample_dir), schema)
    assert to_multiset(
        (*row[:4], row.rule and row.verdict) for row in rows
    ) == to_multiset(
        (page["page_id"], *brute_force.match_url_rule(page["url"], rules))
        for page in stored.table(sample_dir, "pages")
    )
    assert all(
        row.verdict == ("block" if row.probability > 0.5 else "allow")
        for row in rows
        if not row.rule
    )
