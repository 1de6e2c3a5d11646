"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shardfit.llm import decontamination, latent, subsequences
from shardfit.llm.cells import IVFIndex, normalize_rows
from shardfit.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    mark_contamination,
    find_unsearchable_items,
)
from shardfit.llm.latent import TermSpace, compute_idf, right_singular_vectors
from shardfit.llm.passages import NUM_SLOTS, PassageReader
from shardfit.llm.staging import broadcast_object
from shardfit.llm.subsequences import Patterns, lcs_length, weighted_lcs_score
from shardfit.operators.lookups import small_table
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_input,
    to_multiset,
    create_documents_df,
    replace_random_words,
    generate_text,
)

BENCHMARK_ITEMS = [generate_text(1000 + k, 15 + k % 50) for k in range(300)]


def create_benchmark_df(spark, rows):
    return small_table(
        spark,
        [(*row, None)[:3] for row in rows],
        "item_id long, text string, answer string",
    )


def embed_in_random_text(seed, passage):
    return f"{generate_text(seed, 40 + seed % 23)} {passage} {generate_text(-seed, 40)}"


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_lcs_length_matches_brute_force(pattern, text):
    assert lcs_length(pattern, text) == brute_force.common_subsequence(pattern, text)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4), max_size=30), st.lists(st.integers(0, 5), max_size=30)
)
def test_weighted_lcs_matches_brute_force(pattern, text):
    actual = weighted_lcs_score(np.array(pattern), np.array(pattern), np.array(text))
    assert actual == brute_force.weighted_lcs(pattern, pattern, text)


@pytest.mark.parametrize("collide", [False, True])
def test_batch_bounds_are_exact_without_collisions_and_never_underestimate(collide):
    rng = np.random.default_rng(0)
    alphabet = (
        rng.integers(NUM_SLOTS // 64, size=4)
        if collide
        else np.arange(4) * NUM_SLOTS // 4
    )
    slots = rng.choice(alphabet, 64)
    text = rng.choice(alphabet, 200)
    lengths = np.array([1, 5, 20, 63, 64])
    pattern_ids, (starts, stops) = rng.integers(5, size=60), np.sort(
        rng.integers(201, size=(2, 60)), axis=0
    )
    bounds = Patterns(slots, 0 * lengths, lengths).bounds(
        text, pattern_ids, starts, stops
    )
    for length, start, stop, (lcs_bound, trigram_mask) in zip(
        lengths[pattern_ids], starts, stops, bounds.T.tolist(), strict=True
    ):
        pattern, window = slots[:length].tolist(), text[start:stop].tolist()
        expected_lcs = brute_force.common_subsequence(pattern, window)
        trigram_matches = (
            trigram in brute_force.windows(window, 3)
            for trigram in brute_force.windows(pattern, 3)
        )
        expected_mask = sum(
            4 << i for i, is_match in enumerate(trigram_matches) if is_match
        )
        assert (
            (
                lcs_bound >= expected_lcs
                and trigram_mask & expected_mask == expected_mask
            )
            if collide
            else (lcs_bound, trigram_mask) == (expected_lcs, expected_mask)
        )


@pytest.mark.parametrize("at_once", [1, 7])
def test_shared_words_are_never_undercounted(monkeypatch, at_once):
    monkeypatch.setattr(subsequences, "_STRETCHES_AT_ONCE", at_once)
    rng = np.random.default_rng(0)
    alphabet = np.arange(16) * NUM_SLOTS // 16
    slots = rng.choice(alphabet, 64)
    text = rng.choice(alphabet, 30)
    lengths = np.array([1, 5, 20, 63, 64])
    pattern_ids, (starts, stops) = rng.integers(5, size=200), np.sort(
        rng.integers(31, size=(2, 200)), axis=0
    )
    masks = Patterns(slots, 0 * lengths, lengths).present(
        text, pattern_ids, starts, stops
    )
    for length, start, stop, mask in zip(
        lengths[pattern_ids], starts, stops, masks.tolist(), strict=True
    ):
        expected_mask = sum(
            1 << i for i, slot in enumerate(slots[:length]) if slot in text[start:stop]
        )
        assert (mask if at_once == 1 else mask & expected_mask) == expected_mask


def test_ivf_index_maintains_recall_with_sublinear_search_cost():
    rng, search_costs = np.random.default_rng(0), []

    def add_noise(points):
        return normalize_rows(
            points + 0.08 * rng.standard_normal(points.shape, np.float32)
        )

    for size in (1000, 16_000):
        vectors = normalize_rows(rng.standard_normal((size, 64), np.float32))
        index = IVFIndex(vectors, add_noise(vectors), recall=0.95)
        queries = add_noise(vectors[:1000])
        query_ids, vector_ids, cosines = index.search(
            queries, np.full(size, 0.7, np.float32)
        )
        exact_cosines = queries @ vectors.T
        assert (
            cosines == pytest.approx(exact_cosines[query_ids, vector_ids], abs=1e-5)
            and len(query_ids) >= 0.9 * (exact_cosines >= 0.7).sum()
        )
        search_costs.append(len(index.centres) + np.mean(list(map(len, index.members))))
    assert search_costs[1] < 10 * search_costs[0] and search_costs[1] < 16_000 / 10


def test_randomised_svd_approximates_exact_svd(spark):
    texts = [
        generate_text(k, 50, lang) for k in range(12) for lang in ("aa", "bb", "dd")
    ]
    text_df = create_documents_df(spark, enumerate(texts)).select("text")
    reader = broadcast_object(spark, PassageReader())
    slots = PassageReader().read(pa.array(texts)).slots
    idf, num_passages = compute_idf(text_df, reader)
    space = TermSpace(idf, np.setdiff1d(slots, [0]))
    term_mask = np.array([np.isin(space.vocabulary, row) for row in slots])
    assert idf[space.vocabulary] == pytest.approx(
        1 + np.log((num_passages + 1) / (term_mask.sum(axis=0) + 1))
    )

    matrix = term_mask * idf[space.vocabulary] / space.norms(slots)[:, None]
    basis = right_singular_vectors(
        text_df.withColumn("weight", lit(1.0)), reader, space, 48
    )[1:]
    assert basis.T @ basis == pytest.approx(np.eye(48), abs=1e-4)
    assert np.sum((matrix @ basis) ** 2) > 0.93 * np.sum(
        np.linalg.svdvals(matrix)[:48] ** 2
    )


def test_latent_space_is_fitted_on_every_document_of_large_corpus(spark, monkeypatch):
    fitted_texts = []

    def svd_spy(df, *args):
        fitted_texts.extend(row.text for row in df.where("weight > 0").collect())
        return right_singular_vectors(df, *args)

    monkeypatch.setattr(decontamination, "right_singular_vectors", svd_spy)
    texts = [
        embed_in_random_text(1, BENCHMARK_ITEMS[1]),
        *(" ".join([generate_text(k, 100)] * 40) for k in range(100)),
    ]
    leaks = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, [(1, BENCHMARK_ITEMS[1])]),
    )
    assert [(row.doc_rank, row.item_id) for row in leaks.collect()] == [(0, 1)]
    assert len(fitted_texts) == len(texts) + 1 and set(fitted_texts) == {
        *texts,
        BENCHMARK_ITEMS[1],
    }


@pytest.mark.parametrize("paired", [1, 150, 2048])
def test_gram_product_is_exact_for_any_paired_column_count(monkeypatch, paired):
    monkeypatch.setattr(latent, "_PAIRED_COLUMNS", paired)
    rng = np.random.default_rng(0)
    reader = PassageReader()
    texts = pa.array([generate_text(k, 3 * k) for k in range(60)])
    passages = reader.read(texts)
    doc_weights = rng.random(len(texts))
    space = TermSpace(
        np.arange(NUM_SLOTS, dtype=np.float32) ** 0.1,
        np.unique(passages.slots)[1::3][:200],
    )
    term_mask = np.array([np.isin(space.vocabulary, row) for row in passages.slots])
    matrix = (
        term_mask
        * space.column_weights()[1:]
        * (doc_weights[passages.owners] / space.norms(passages.slots))[:, None]
    )
    projection = rng.standard_normal((space.width, 5), np.float32)
    actual = latent._gram_product(
        [pa.record_batch({"text": texts, "weight": doc_weights})],
        reader,
        space,
        projection,
    )
    assert actual[1:] == pytest.approx(matrix.T @ matrix @ projection[1:], abs=1e-5)


def test_recall_of_paraphrases_against_brute_force(spark):
    leaks = {
        k: embed_in_random_text(
            k, replace_random_words(item, k, len(item.split()) * (k % 4) // 10)
        )
        for k, item in enumerate(BENCHMARK_ITEMS)
    }
    docs = create_documents_df(
        spark, [*leaks.items(), *((k, generate_text(k, 150)) for k in range(300, 500))]
    )
    matches = {
        row.doc_id: row.item_ids
        for row in mark_contamination(
            docs, create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
    }
    for doc_id, text in leaks.items():
        words = re.findall(r"\w+", BENCHMARK_ITEMS[doc_id])
        assert brute_force.common_subsequence(
            words, re.findall(r"\w+", text)
        ) >= 0.6 * len(words)
    assert all(item_ids in ([], [doc_id]) for doc_id, item_ids in matches.items())
    assert all(matches[doc_id] for doc_id in leaks if doc_id % 4 == 0)
    assert np.mean([bool(matches[doc_id]) for doc_id in leaks]) >= 0.98


def test_detects_leaks_at_threshold_but_not_below(spark):
    items = [generate_text(2000 + k, 60).split() for k in range(60)]

    def keep_shortest_words(words, num_kept):
        """Mask all but the ``num_kept`` shortest words, which are also the most common."""
        kept_positions = sorted(range(len(words)), key=lambda i: len(words[i]))[
            :num_kept
        ]
        return [
            word if i in kept_positions else "other" for i, word in enumerate(words)
        ]

    cases = []
    for k, words in enumerate(items):
        for missing, item_ids in ((0, [k]), (1, [])):
            cases.append((words[k % 30 :][: 13 - missing], item_ids))
            cases.append((keep_shortest_words(words[:-1], 36 - missing), item_ids))
            paraphrase = (
                [*keep_shortest_words(words, 27 - missing), "yes"]
                if k % 2
                else keep_shortest_words(words[:45], 12 - missing)
            )
            cases.append(
                (
                    paraphrase if k % 2 or missing else [*paraphrase, *words[45:]],
                    item_ids,
                )
            )
    rows = [
        (
            k,
            f"{generate_text(k, 40 + k % 23, 'dd')} {' '.join(words)} {generate_text(-k, 40, 'dd')}",
        )
        for k, (words, _) in enumerate(cases)
    ]
    benchmark_df = create_benchmark_df(
        spark,
        [
            (k, " ".join(words), "yes" if k % 2 else None)
            for k, words in enumerate(items)
        ],
    )
    matches = {
        row.doc_id: row.item_ids
        for row in mark_contamination(
            create_documents_df(spark, rows), benchmark_df
        ).collect()
    }
    assert matches == {k: item_ids for k, (_, item_ids) in enumerate(cases)}


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(0.8, 0.3, min_quote_words=5, min_words=2)],
)
def test_find_leaks_matches_brute_force(spark, search):
    sizes = [0, 2, 3, 4, 7, 8, 9, 12, 13, 14, 20, 20, 33, 40, 40, 64, 65, 150]
    items = [
        (k, generate_text(k, size), generate_text(-k, (0, 1, 0, 6)[k % 4]))
        for k, size in enumerate(sizes)
    ]
    texts = [
        f"{generate_text(99 + k, 9 * k)} {replace_random_words(text, k, size * k // 12)} {answer}"
        for (_, text, answer), size in zip(items, sizes, strict=True)
        for k in range(9)
    ]
    weights = brute_force.idf_weights(texts)
    match_types = {
        (doc_id, item[0]): brute_force.classify_contamination(
            *map(brute_force.terms, (text, *item[1:])), weights, search
        )
        for doc_id, text in enumerate(texts)
        for item in items
    }
    leaks = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, items),
        search,
    )
    actual = to_multiset(
        [match_types[row.doc_rank, row.item_id]] for row in leaks.collect()
    )
    expected = to_multiset(zip(match_types.values()))
    assert actual[None,] == 0 and actual["quote",] == expected["quote",] > 20
    assert actual["paraphrase",] >= 0.95 * expected["paraphrase",] > 10


def test_vector_retrieval_alone_finds_leaks_and_depends_on_latent_space(
    spark, monkeypatch
):
    quotes = {
        k: " ".join(BENCHMARK_ITEMS[k].split()[k % 3 :][:13]) for k in range(0, 300, 2)
    }
    paraphrases = {
        k: replace_random_words(
            BENCHMARK_ITEMS[k], k, len(BENCHMARK_ITEMS[k].split()) * 4 // 10
        )
        for k in range(1, 300, 2)
    }
    docs = create_documents_df(
        spark,
        [
            (k, embed_in_random_text(k, text))
            for k, text in (quotes | paraphrases).items()
        ],
    )

    def get_match_cosines():
        rows = mark_contamination(
            docs,
            create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
            LeakSearchConfig(exact_quotes=False),
        ).collect()
        return {row.doc_id: row.cosine for row in rows if row.item_ids == [row.doc_id]}

    cosines = get_match_cosines()
    assert all(
        len(cosines.keys() & leaks) >= 0.95 * len(leaks)
        for leaks in (quotes, paraphrases)
    )
    assert 0.3 <= min(cosines.values()) <= max(cosines.values()) <= 1
    monkeypatch.setattr(
        decontamination,
        "right_singular_vectors",
        lambda *args: np.zeros((args[2].width, 8)),
    )
    assert get_match_cosines() == {}


def test_handles_edge_case_rows_answers_and_multiple_pages(spark):
    question = generate_text(7000, 40)
    partial_question = " ".join(question.split()[:10] + question.split()[12:22])
    items = [
        (1, BENCHMARK_ITEMS[1]),
        (2, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[30]),
        (3, None),
        (4, "?!"),
        (5, "one"),
    ]
    items += [(6, question, "Forty-Two")]
    cases = [
        (
            20,
            f"{LONG_TEXT} {BENCHMARK_ITEMS[1].upper().replace(' ', ' — ')}",
            True,
            1,
            2,
        ),
        (None, embed_in_random_text(1, BENCHMARK_ITEMS[30]), True),
        (21, embed_in_random_text(2, f"{partial_question} so forty two"), True, 6),
        (21, embed_in_random_text(2, f"{partial_question} so forty two"), True, 6),
        (21, embed_in_random_text(2, f"{partial_question} so forty one"), False),
        (23, embed_in_random_text(4, " ".join(question.split()[8:24])), True, 6),
        (22, embed_in_random_text(3, " ".join(reversed(question.split()))), False),
    ]
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *(row[:2] for row in cases)], clashing=True
    )
    result = mark_contamination(
        docs, create_benchmark_df(spark, items), LeakSearchConfig(page_bytes=700)
    )
    assert to_multiset(
        (row.doc_id, row.contaminated, *row.item_ids) for row in result.collect()
    ) == to_multiset(
        [
            *((row[0], False) for row in EDGE_CASE_ROWS),
            *((row[0], *row[2:]) for row in cases),
        ]
    )
    assert_preserves_input(
        result, docs, "contaminated", "item_ids", "overlap", "cosine"
    )


def test_searches_scripts_without_spaces_and_reports_short_items(spark, caplog):
    items = [
        "小明有三个苹果，吃了一个，还剩几个？",
        "ふじさんのたかさは何メートルですか",
        "แม่น้ำสายใดยาวที่สุดในโลกนี้",
        "Is it?",
        None,
    ]
    texts = [
        items[0],
        "Q7小明 有 三个 苹果 吃了 两个 还剩 几个呢",
        f"では{items[1]}ね",
        f"{generate_text(1, 30)} {items[2]}",
    ]
    texts += ["小红买了五本书，送给朋友两本。", "Is it?"]
    benchmark_df = create_benchmark_df(spark, enumerate(items))
    rows = sorted(
        mark_contamination(
            create_documents_df(spark, enumerate(texts)), benchmark_df
        ).collect()
    )
    assert [row.item_ids for row in rows] == [[0], [0], [1], [2], [], []]
    assert "2 benchmark items" in caplog.text
    assert sorted(
        row.item_id for row in find_unsearchable_items(benchmark_df).collect()
    ) == [3, 4]


def test_stopword_only_overlap_is_not_flagged(spark):
    rng = random.Random(0)
    stopwords = "the of a and to".split()
    item_stopwords = rng.choices(stopwords, k=12)
    rare_words = generate_text(1, 8, "bb").split()
    texts = [" ".join(item_stopwords), " ".join(item_stopwords[:5] + rare_words[:7])]
    texts += [" ".join(rng.choices(stopwords, k=200)) for _ in range(20)]
    result = mark_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, [(7, " ".join(item_stopwords + rare_words))]),
    )
    assert [
        (row.doc_id, row.overlap) for row in result.collect() if row.contaminated
    ] == [(1, 0.6)]


@pytest.mark.parametrize(("pages_per_scan", "expected_scans"), [(2, [2, 1]), (16, [3])])
def test_pages_are_batched_per_corpus_scan(
    spark, monkeypatch, pages_per_scan, expected_scans
):
    scans = []
    original_searcher = decontamination._searcher
    monkeypatch.setattr(
        decontamination,
        "_searcher",
        lambda *args: scans.append(len(args[0]())) or original_searcher(*args),
    )
    docs = create_documents_df(
        spark, [(k, embed_in_random_text(k, BENCHMARK_ITEMS[k])) for k in range(4)]
    )
    config = LeakSearchConfig(page_bytes=200, pages_per_scan=pages_per_scan)
    result = mark_contamination(
        docs, create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS[:3])), config
    )
    assert {row.doc_id: row.item_ids for row in result.collect()} == {
        0: [0],
        1: [1],
        2: [2],
        3: [],
    }
    assert scans == expected_scans


def test_empty_tables(spark, no_docs, odd_docs):
    assert (
        mark_contamination(
            no_docs, create_benchmark_df(spark, [(1, BENCHMARK_ITEMS[1])])
        ).collect()
        == []
    )
    assert not any(
        row.contaminated
        for row in mark_contamination(
            odd_docs, create_benchmark_df(spark, [])
        ).collect()
    )
