"""Tests for language identification with a string kernel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from shardfit.limits import BROADCAST_VALUES
from shardfit.llm import jobs, language
from shardfit.llm.language import (
    LanguageModel,
    SpectrumKernel,
    _solve_nystrom_ridge,
    fit_language_model,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_preserves_input,
    to_multiset,
    create_documents_df,
    generate_text,
)


def generate_labeled_rows(seeds, num_words):
    return [
        (seed, generate_text(seed, num_words, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *generate_labeled_rows(range(100, 160), 40)],
        clashing=True,
    )
    return fit_language_model(docs, rows_per_language=40, landmarks=32)


@pytest.mark.parametrize("block_bytes", [5, 1 << 17])
def test_presence_dot_products_count_shared_ngrams(monkeypatch, block_bytes):
    monkeypatch.setattr(language, "_BLOCK_BYTES", block_bytes)
    texts = ["Abracadabra", "cadaver", "", "日本語 abra"]
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        }
        for text in padded
    ]
    presence = np.vstack(list(SpectrumKernel(3, 20).presence(pa.array(texts)))).astype(
        np.float32
    )
    assert (presence @ presence.T).tolist() == [
        [len(left & right) for right in ngram_sets] for left in ngram_sets
    ]


def test_nystrom_matches_exact_kernel_ridge_when_all_rows_are_landmarks():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 30))
    targets = np.eye(3)[rng.integers(3, size=12)]
    kernel = points @ points.T
    expected = np.linalg.solve(kernel + 0.5 * np.eye(12), targets)
    assert _solve_nystrom_ridge(
        kernel, kernel @ kernel, kernel @ targets, 0.5
    ) == pytest.approx(expected)


@pytest.mark.parametrize(("words", "accuracy"), [(50, 1.0), (3, 0.95)])
def test_held_out_accuracy(spark, model, words, accuracy):
    result = model.identify(
        create_documents_df(spark, generate_labeled_rows(range(50), words))
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in result]) >= accuracy
    assert all(0.25 <= row.score <= 1 for row in result)


def test_prediction_uses_full_text_and_ignores_metadata(spark, model):
    text = f"{generate_text(1, 40, 'bb')} {generate_text(2, 4000, 'dd')}"
    result = model.identify(
        create_documents_df(spark, [(1, text, "aa", "x"), (2, text, None, None)])
    ).collect()
    assert [row.lang_pred for row in result] == ["dd", "dd"] and result[
        0
    ].score == pytest.approx(result[1].score)


def test_handles_edge_case_rows(model, odd_docs):
    result = model.identify(odd_docs)
    assert to_multiset(
        result.where("lang_pred = 'und'").select("doc_id", "score").collect()
    ) == to_multiset((doc_id, 0.0) for doc_id in (1, 2, 3, 5, None))
    assert result.count() == len(EDGE_CASE_ROWS)
    assert_preserves_input(result, odd_docs, "lang_pred", "score")


def test_filter_rejects_unwanted_and_unknown_languages(spark, model):
    docs = create_documents_df(
        spark,
        [
            (1, generate_text(1, 30)),
            (2, generate_text(2, 30, "bb")),
            (3, "日本語のテキストです" * 5),
            (4, None),
        ],
    )
    assert [row.doc_id for row in model.keep(docs, ["aa", "cc", "dd"]).collect()] == [1]


@pytest.mark.parametrize("count", [1, 2, 4])
def test_filter_rejects_unknown_scripts_regardless_of_language_count(spark, count):
    known_languages = list(SYLLABLES)[:count]
    model = fit_language_model(
        create_documents_df(
            spark,
            [
                row
                for row in generate_labeled_rows(range(30), 60)
                if row[2] in known_languages
            ],
        )
    )
    han_text = "".join(
        map(chr, 0x4E00 + np.random.default_rng(0).zipf(1.3, 100_000) % 3000)
    )
    unknown_texts = [
        "日本語のテキストです" * 5,
        "Αυτό είναι ένα απλό ελληνικό κείμενο.",
        "qzx wvk jjq",
        han_text,
    ]
    known_texts = [
        generate_text(99, num_words, lang)
        for lang in known_languages
        for num_words in (8, 20_000)
    ]
    known_texts.append(
        f"{generate_text(98, 40, known_languages[0])} {generate_text(97, 40, known_languages[-1])}"
    )
    filtered_df = model.keep(
        create_documents_df(spark, enumerate(known_texts + unknown_texts))
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(known_texts))
    )


def test_fit_matches_reference_implementation(spark):
    docs = create_documents_df(spark, generate_labeled_rows(range(12), 6))
    fitted_model = fit_language_model(
        docs, SpectrumKernel(3, 20), landmarks=16, ridge=0.1
    )
    shuffled_rows = docs.orderBy(shiftrightunsigned(xxhash64("text"), 11)).collect()
    texts_by_language = [
        [row.text for row in shuffled_rows if row.lang == lang] for lang in SYLLABLES
    ]
    examples = [
        (example, label)
        for label, texts in enumerate(texts_by_language)
        for rank, text in enumerate(texts, 1)
        for example in (text, text[len(text) // 2 - 1 :][: 8 + rank])
    ]

    def extract_ngrams(text):
        return {
            ngram
            for length in (1, 2, 3)
            for ngram in brute_force.windows(f" {text} ", length)
        }

    def compute_kernel(texts):
        text_ngrams = map(extract_ngrams, texts)
        landmark_ngrams = list(map(extract_ngrams, landmarks))
        return np.array(
            [
                [len(a & b) / np.sqrt(len(a) * len(b)) for b in landmark_ngrams]
                for a in text_ngrams
            ]
        )

    landmarks = [text for texts in texts_by_language for text in texts[:4]]
    held_out_texts = [row[1] for row in generate_labeled_rows([50], 6)]
    features = compute_kernel([text for text, _ in examples])
    targets = np.eye(4)[[label for _, label in examples]]
    dual_coefs = np.linalg.solve(
        features.T @ features + 0.1 * compute_kernel(landmarks), features.T @ targets
    )
    assert fitted_model.outputs(pa.array(held_out_texts)) == pytest.approx(
        compute_kernel(held_out_texts) @ dual_coefs, abs=0.01
    )


def test_weights_and_threshold_count_each_distinct_text_once(spark):
    rows = [
        (k, generate_text(k, 6, lang), lang)
        for lang, size in (("aa", 120), ("bb", 30), ("cc", 5))
        for k in range(size)
    ]
    docs = create_documents_df(spark, rows + rows[::7] * 3)
    kernel = SpectrumKernel(3, 12)
    fitted_model = fit_language_model(
        docs, kernel, rows_per_language=10, landmarks=12, ridge=0.1
    )
    shuffled_rows = sorted(
        set(
            docs.select(
                shiftrightunsigned(xxhash64("text"), 11), "text", "lang"
            ).collect()
        )
    )
    examples, landmarks = [], []
    for label, lang in enumerate(fitted_model.languages):
        language_rows = [row for row in shuffled_rows if row.lang == lang]
        landmarks += [row.text for row in language_rows[:4]]
        for rank, (text_hash, text, _) in enumerate(language_rows, 1):
            position = rank if rank <= 10 else 11 + text_hash
            for example in (text, text[len(text) // 2 - 1 :][: 8 + position % 56]):
                examples.append(
                    (example, label, min(10 / len(language_rows), 1), position % 5 == 0)
                )

    def vectorize(texts):
        presence = np.vstack(list(kernel.presence(pa.array(texts)))).astype(float)
        return presence / np.sqrt(presence.sum(axis=1, keepdims=True))

    def fit_predict(weights):
        weighted_features = features.T * weights
        return features @ np.linalg.solve(
            weighted_features @ features + 0.1 * basis @ basis.T,
            weighted_features @ np.eye(3)[labels],
        )

    texts, labels, weights, held_out = map(np.array, zip(*examples))
    basis = vectorize(landmarks)
    features = vectorize(texts) @ basis.T
    assert fitted_model.outputs(pa.array(texts)) == pytest.approx(
        fit_predict(weights), abs=1e-4
    )
    held_out_scores = np.repeat(
        fit_predict(weights * ~held_out).max(axis=1),
        np.rint(12 * weights * held_out).astype(int),
    )
    assert fitted_model.min_output == pytest.approx(
        np.quantile(held_out_scores, 0.1) / 2, abs=1e-4
    )


def test_model_is_unchanged_when_duplicates_exceed_broadcast_limit(
    spark, configure, model
):
    configure({BROADCAST_VALUES.key: 1})
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *generate_labeled_rows(range(100, 160), 40)] * 2
    )
    no_broadcast_model = fit_language_model(docs, rows_per_language=40, landmarks=32)
    assert np.allclose(no_broadcast_model.weights, model.weights, atol=1e-5)
    assert no_broadcast_model.min_output == pytest.approx(model.min_output, abs=1e-4)


def test_landmark_overlaps_do_not_overflow_uint8():
    presence_by_slot = (np.arange(900)[:, None] < [0, 255, 256, 900]).astype(np.uint8)
    assert 30 * language._landmark_overlaps(
        np.ones(900, np.uint8), presence_by_slot
    ) == pytest.approx([0, 255, 256, 900])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = create_documents_df(
        spark,
        [(k, *row[1:]) for k, row in enumerate(generate_labeled_rows(range(10), 30))],
    )
    results = []
    for name, label in (("true", col("lang")), ("wrong", lit("zz"))):
        relabeled_df = docs.withColumn(
            "lang", when(jobs.held_out(), label).otherwise(col("lang"))
        )
        relabeled_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        results.append(sorted(jobs.language_id(spark, f"{tmp_path}/{name}").collect()))
    assert [(*row[:3], pytest.approx(row.score)) for row in results[0]] == list(
        map(tuple, results[1])
    )


def test_ties_resolve_to_first_language(spark):
    uniform_model = LanguageModel(
        SpectrumKernel(), ("aa", "bb"), np.ones((1 << 15, 2), np.float32)
    )
    assert uniform_model.identify(create_documents_df(spark, [(1, "word")])).select(
        "lang_pred", "score"
    ).first() == ("aa", 0.5)


def test_max_languages_is_configurable(spark):
    docs = create_documents_df(
        spark, [(k, chr(0x4E00 + k) * 3, f"l{k:03}") for k in range(520)]
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(docs)
    fitted_model = fit_language_model(
        docs, SpectrumKernel(slot_bits=13), max_languages=520
    )
    assert fitted_model.identify(docs).where("lang_pred = lang").count() == 520


def test_fit_and_identify_handle_empty_input(model, no_docs, odd_docs):
    assert model.identify(no_docs).collect() == []
    assert {
        row.lang_pred
        for row in fit_language_model(no_docs).identify(odd_docs).collect()
    } == {"und"}
