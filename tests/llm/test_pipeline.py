"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from shardfit.llm import decontamination, language
from shardfit.llm.staging import staged
from shardfit.operators.lookups import small_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_multiset,
    create_documents_df,
    replace_random_words,
    generate_text,
)

ITEM = generate_text(900, 30)
PASSAGE = generate_text(901, 55)
CLEAN_ROWS = [
    (100 + k, generate_text(100 + k, 80, lang), lang)
    for k, lang in enumerate(list(SYLLABLES) * 8)
]
DIRTY_ROWS = [
    (200, replace_random_words(CLEAN_ROWS[0][1], 1, 1)),
    (201, f"{generate_text(201, 60)} {PASSAGE}"),
    (202, f"{PASSAGE} {generate_text(202, 60)}"),
    (203, f"{generate_text(203, 40)} {ITEM} {generate_text(204, 40)}"),
    (205, generate_text(205, 60, "cc"), None),
    (206, " ".join(PASSAGE.split()[:25])),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    create_documents_df(
        spark, [*EDGE_CASE_ROWS, *CLEAN_ROWS, *DIRTY_ROWS], clashing=True
    ).write.parquet(f"{path}/documents.parquet")
    small_table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


@pytest.fixture(scope="module")
def results(spark, tokenizer, folder):
    """Run the pipeline once and return each stage's output rows, keyed by stage name."""
    stage_dfs = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "staged",
            lambda df: stage_dfs.append(staged(df)) or stage_dfs[-1],
        )
        assert corpus_pipeline.run(spark, folder) is stage_dfs[-1]
    return {
        name: df.collect()
        for (name, _), df in zip(corpus_pipeline.STAGES, stage_dfs, strict=True)
    }


def get_dropped_ids(before, after):
    return to_multiset(row[:1] for row in before) - to_multiset(
        row[:1] for row in after
    )


def test_language_id_drops_texts_without_letters_and_keeps_unlabeled_rows(results):
    dropped_ids = get_dropped_ids(
        [*EDGE_CASE_ROWS, *CLEAN_ROWS, *DIRTY_ROWS], results["language_id"]
    )
    assert (
        to_multiset(zip([1, 2, 3, 5, None]))
        <= dropped_ids
        <= to_multiset(zip([1, 2, 3, 4, 5, 6, None]))
    )


def test_language_id_on_unlabeled_corpus_drops_only_texts_without_letters(
    spark, folder
):
    docs = create_documents_df(spark, [(1, "words", None), (2, "123", None)])
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()
    ] == [1]


def test_language_model_trains_on_all_documents(spark, folder, monkeypatch):
    examples = []
    original_sum = language.sum_over_tasks
    monkeypatch.setattr(
        language,
        "sum_over_tasks",
        lambda *args: examples.extend(args[0].collect()) or original_sum(*args),
    )
    texts = [generate_text(k, 8) for k in range(2100)]
    corpus_pipeline.keep_known_languages(
        spark, create_documents_df(spark, enumerate(texts)), folder
    )
    assert set(texts) <= {row.text for row in examples}


def test_jaccard_join_keeps_one_document_per_duplicate_group(results):
    assert get_dropped_ids(
        results["language_id"], results["jaccard_join"]
    ) == to_multiset(zip([9, 9, 200, 2**62]))


def test_substring_dedup_removes_later_occurrences(results):
    assert get_dropped_ids(
        results["jaccard_join"], results["substring_dedup"]
    ) == to_multiset([(206,)])
    (changed_row,) = set(results["substring_dedup"]) - set(results["jaccard_join"])
    assert (changed_row.doc_id, changed_row.text, changed_row.n_chars) == (
        202,
        generate_text(202, 60),
        len(generate_text(202, 60)),
    )


def test_decontamination_drops_benchmark_leaks(results):
    assert get_dropped_ids(
        results["substring_dedup"], results["decontamination"]
    ) == to_multiset([(203,)])


def test_decontamination_fits_svd_on_all_documents(spark, folder, monkeypatch):
    row_counts = []
    original_svd = decontamination.right_singular_vectors
    monkeypatch.setattr(
        decontamination,
        "right_singular_vectors",
        lambda *args: row_counts.append(args[0].count()) or original_svd(*args),
    )
    docs = create_documents_df(
        spark,
        [
            DIRTY_ROWS[3],
            *((k, " ".join([generate_text(k, 100)] * 40)) for k in range(100)),
        ],
    )
    clean_df = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == list(
        range(100)
    )
    assert row_counts == [docs.count() + 1]


def test_clean_documents_keep_their_text_and_columns(spark, folder, results):
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(results[name][0].asDict()) == columns
        assert to_multiset([*CLEAN_ROWS, (7, LONG_TEXT, "aa")]) <= to_multiset(
            row[:3] for row in results[name]
        )


def test_packs_all_remaining_documents(tokenizer, results):
    remaining_rows = results["decontamination"]
    lengths = [
        (row.doc_id, len(tokenizer.encode(row.text, add_special_tokens=False)) + 1)
        for row in remaining_rows
    ]
    assert to_multiset(
        (piece.doc_id, piece.doc_tokens)
        for piece in results["packing"]
        if piece.start == 0
    ) == to_multiset(lengths)
    assert sum(piece.length for piece in results["packing"]) == sum(
        length for _, length in lengths
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    calls = []
    length_exprs = iter(["raise_error('stopped')", "7"])

    def select(spark, docs, sf_dir):
        calls.append("select")
        return docs.where("doc_id IN (100, 101)")

    def pack(spark, docs, sf_dir):
        calls.append("pack")
        return docs.selectExpr(
            f"bigint({next(length_exprs)}) AS length", "0L AS sequence_id"
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("select", select), ("pack", pack)])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([folder, str(tmp_path)])
    corpus_pipeline.main([folder, str(tmp_path)])
    assert capsys.readouterr().out.endswith("packed 14 ids into 1 sequences\n")
    assert (
        corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path)).count() == 2
    )
    assert calls == ["select", "pack", "pack"]
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run_with_checkpoints(spark, f"{folder}-other", str(tmp_path))


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in corpus_pipeline.STAGES],
    ids=lambda stage: stage.__name__,
)
def test_stage_handles_empty_input(spark, tokenizer, folder, no_docs, stage):
    assert stage(spark, no_docs, folder).collect() == []


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", [1, 2, 3, 5, None]),
        ("jaccard_join", [9, 9, 2**62]),
        ("substring_dedup", [2**62]),
        ("decontamination", [300]),
        ("packing", []),
    ],
)
def test_stage_handles_edge_case_rows_and_multi_megabyte_text(
    spark, tokenizer, folder, name, gone
):
    rows = [
        *EDGE_CASE_ROWS,
        *CLEAN_ROWS,
        (300, f"{generate_text(300, 450_000)} {ITEM}"),
    ]
    docs = staged(create_documents_df(spark, rows, clashing=True))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    if name == "packing":
        assert to_multiset(
            result.where("start = 0").select("doc_id").collect()
        ) == to_multiset(row[:1] for row in rows)
    else:
        output_rows = result.collect()
        assert get_dropped_ids(rows, output_rows) == to_multiset(
            zip(gone)
        ) and to_multiset(output_rows) <= to_multiset(docs.collect())
