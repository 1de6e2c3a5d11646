"""Tests for quality filtering based on compression ratio bands."""

from __future__ import annotations

import base64
import math
import random

import pytest
import zstandard

from shardfit.llm.quality import (
    QualityRules,
    fit_bands,
    judge_by_own_bands,
    judge_quality,
    filter_by_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.frames import get_physical_plan


def generate_noise(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(num_words)
    )


@pytest.mark.parametrize("judge", [judge_quality, judge_by_own_bands])
def test_counts_match_reference_on_edge_case_rows(spark, judge):
    rng = random.Random(2)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (k, "".join(rng.choices("aé# \n\n\r", k=rng.randrange(200))))
            for k in range(20, 80)
        ),
    ]
    result = judge(create_documents_df(spark, rows, clashing=True)).collect()
    assert to_multiset(row[:6] for row in result) == to_multiset(
        (row[0], *brute_force.quality_counts(row[1])) for row in rows
    )
    for row in result:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.reason is None) and not (row.kept and row.base_failed)
    assert {
        (row.reason, row.compression_ratio) for row in result if row.doc_id in (1, 2)
    } == {("too_short", None)}


def test_keeps_prose_of_varied_lengths_and_rejects_junk(spark):
    # The junk documents are synthetic.
    repeated_passage = " ".join(generate_text(3, 15).split())
    cases = [
        *(
            (None, generate_text(num_words, num_words))
            for num_words in (50, 200, 2000, 30_000)
        ),
        (None, f"{repeated_passage} {generate_text(4, 30)} {repeated_passage}"),
        ("too_short", generate_text(1, 49)),
        (
            "repeated_words",
            f"{repeated_passage} {generate_text(4, 29)} {repeated_passage}",
        ),
        ("repetitive", " ".join(f"{'=' * 30}{k}" for k in range(200))),
        ("incompressible", generate_noise(1, 300)),
        ("odd_chunks", f"{generate_text(5, 900)} {generate_noise(2, 250)}"),
        ("odd_chunks", f"{generate_text(6, 900)} {'-' * 4100}"),
    ]
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )
    assert [row.reason for row in sorted(judge_quality(docs).collect())] == [
        reason for reason, _ in cases
    ]
    assert sorted(filter_by_quality(docs).collect()) == sorted(
        docs.where("doc_id < 5").collect()
    )


def test_band_limits_depend_on_text_length():
    rules = QualityRules(bands=((100, 0.6, 1.0), (10_000, 0.2, 0.6)))
    for size, band in {1: (0.6, 1.0), 1000: (0.4, 0.8), 10**9: (0.2, 0.6)}.items():
        assert rules.band(size) == pytest.approx(band)


def test_fitted_bands_reject_junk_that_default_bands_accept(spark, no_docs):
    junk_rows = [(-k, generate_text(k, 150).replace(" ", " || ")) for k in range(1, 6)]
    docs = create_documents_df(
        spark, [*((k, generate_text(k, 150 + k)) for k in range(200)), *junk_rows]
    )
    assert filter_by_quality(docs).count() == 205
    assert sorted(
        row.doc_id for row in filter_by_quality(docs, fit_bands(docs)).collect()
    ) == list(range(200))
    assert fit_bands(no_docs) == QualityRules()


def test_fitted_bands_are_robust_to_near_duplicates_and_mixed_scripts(spark):
    # The junk documents are synthetic near-duplicates that make up over a third of the rows.
    junk_rows = [
        (-k, replace_random_words(generate_text(1, 150), k, k % 3).replace(" ", " || "))
        for k in range(1, 250)
    ]
    clean_rows = [
        (k, generate_text(k, 130 + k * 2 // 3, "aa" if k % 20 else "dd"))
        for k in range(400)
    ]
    docs = create_documents_df(spark, [*clean_rows, *junk_rows])
    result = judge_by_own_bands(docs).collect()
    assert {row.reason for row in result if row.doc_id < 0} == {"repetitive"}
    assert sorted(row.doc_id for row in result if row.kept) == list(range(400))
    assert to_multiset(result) == to_multiset(
        judge_quality(docs, fit_bands(docs)).collect()
    )


def test_fitted_bands_cover_sparse_length_buckets(spark):
    # The junk documents are synthetic. The last one passes the document-level compression ratio check.
    junk_rows = [
        (-k, generate_text(k, num_words).replace(" ", "## "))
        for k, num_words in ((1, 5000), (2, 20_000))
    ]
    junk_rows.append(
        (-3, f"{generate_text(3, 4000)} {generate_text(4, 1800).replace(' ', '## ')}")
    )
    clean_rows = [
        (k, generate_text(k, num_words))
        for k, num_words in enumerate([*range(100, 500, 2), 3000, 9000, 40_000])
    ]
    docs = create_documents_df(spark, [*clean_rows, *junk_rows])
    assert filter_by_quality(docs).count() == len(clean_rows) + len(junk_rows)
    rejected_by_id = {
        row.doc_id: row for row in judge_by_own_bands(docs).collect() if not row.kept
    }
    assert {doc_id: row.reason for doc_id, row in rejected_by_id.items()} == {
        -1: "repetitive",
        -2: "repetitive",
        -3: "odd_chunks",
    }
    assert all(
        row.n_repetitive_chunks > 0.3 * row.n_chunks for row in rejected_by_id.values()
    )
    assert sorted(
        row.doc_id for row in filter_by_quality(docs, fit_bands(docs)).collect()
    ) == list(range(len(clean_rows)))


@pytest.mark.parametrize("spread", [0, 100, 300, 1500])
def test_rejects_junk_regardless_of_length_distribution(spark, spread):
    # The junk documents are synthetic.
    rng = random.Random(0)
    junk_rows = [
        (-k, generate_text(-k, 600).replace(" ", "## ")[:2000]) for k in range(1, 21)
    ]
    clean_rows = [
        (k, generate_text(k, 600)[: 2000 + rng.randint(-spread, spread)])
        for k in range(600)
    ]
    result = judge_by_own_bands(
        create_documents_df(spark, clean_rows + junk_rows)
    ).collect()
    assert {row.reason for row in result if row.doc_id < 0} == {"repetitive"}
    assert sum(row.kept for row in result) >= 597


def test_bands_narrow_monotonically_as_distinct_texts_are_added(spark):
    def compute_band_width(seeds):
        ((_, low, high),) = fit_bands(
            create_documents_df(spark, [(k, generate_text(k, 400)) for k in seeds])
        ).fitted_chunks
        return high - low

    widths = [compute_band_width(range(count)) for count in (1, 4, 16, 64)]
    assert (
        widths == sorted(widths, reverse=True)
        and compute_band_width([0] * 64) == widths[0]
    )


def test_ratios_and_filter_results_match_reference_implementation(spark):
    # The junk documents are synthetic.
    texts = [
        f"{generate_text(k, 60 + 9 * k)} {generate_noise(k, k % 7 * (k % 5 == 0) * 9)}"
        for k in range(120)
    ]
    texts += [generate_text(k, 500).replace(" ", "## ", 25 * k) for k in range(20)]
    docs = create_documents_df(spark, enumerate(texts))
    rules = fit_bands(docs)

    def compute_ratio(data):
        return len(
            zstandard.ZstdCompressor(level=3, write_content_size=False).compress(data)
        ) / len(data)

    def is_within_bands(data, fitted_band):
        return all(
            low <= compute_ratio(data) <= high
            for low, high in (rules.band(len(data)), fitted_band[1:])
        )

    expected = []
    for data in map(str.encode, texts):
        chunks = [
            data[min(start, len(data) - 1024) :][:1024]
            for start in range(0, len(data), 1024)
            if len(data) >= 1024
        ]
        num_outliers = sum(
            not is_within_bands(chunk, rules.fitted_chunks[0]) for chunk in chunks
        )
        doc_within_bands = is_within_bands(
            data, rules.fitted[math.floor(16 * math.log2(len(data)))]
        )
        expected.append(
            (
                compute_ratio(data),
                doc_within_bands and num_outliers <= 0.3 * len(chunks),
            )
        )
    assert [
        (row.compression_ratio, row.kept)
        for row in sorted(judge_by_own_bands(docs).collect())
    ] == expected
    assert 10 < sum(not passed for _, passed in expected) < 45


def test_band_limits_are_inclusive(spark):
    docs = create_documents_df(spark, [(1, generate_text(1, 80))])
    ratio = judge_quality(docs).first().compression_ratio
    limits = [
        (ratio, ratio),
        (math.nextafter(ratio, 1), 1.0),
        (0.0, math.nextafter(ratio, 0)),
    ]
    reasons = [
        judge_quality(docs, QualityRules(bands=((1, *band),))).first().reason
        for band in limits
    ]
    assert reasons == [None, "repetitive", "incompressible"]


def test_plan_has_one_arrow_eval_and_no_shuffle(spark):
    plan = get_physical_plan(
        judge_quality(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_empty_input(no_docs):
    assert (
        judge_quality(no_docs).collect() == judge_by_own_bands(no_docs).collect() == []
    )
