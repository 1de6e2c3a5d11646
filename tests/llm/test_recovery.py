"""The corpus jobs return the same rows when shuffle outputs vanish under them, as they do with a lost executor."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from shardfit.llm import jobs
from shardfit.llm.documents import read_documents
from shardfit.llm.spelling import group_spellings, extract_word_occurrences
from shardfit.llm.whitening import deduplicate_vectors, fit_whitening
from shardfit.operators.lookups import small_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
)

PASSAGE = generate_text(900, 60)


def spellings(spark, folder):
    return group_spellings(extract_word_occurrences(read_documents(spark, folder)))


def whitened_signs(spark, folder):
    table = spark.read.parquet(f"{folder}/pages.parquet").selectExpr(
        "array(page_id, page_id % 7) AS embedding"
    )
    return (
        fit_whitening(deduplicate_vectors(table))
        .transform(table)
        .selectExpr("embedding", "whitened[1] > 0 AS sign")
    )


JOBS = [
    jobs.suffix_array_dedup,
    jobs.compression_quality,
    jobs.jaccard_components,
    jobs.language_id,
    jobs.stratified_shards,
    jobs.grammar_token_files,
    jobs.license_scan,
    jobs.hilbert_packing,
    jobs.substring_dedup,
    jobs.benchmark_contamination,
    jobs.url_verdicts,
    spellings,
    whitened_signs,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    copies = [
        (100 + k, replace_random_words(generate_text(k % 4, 120), k, k % 3))
        for k in range(40)
    ]
    quoting = [
        (
            200 + k,
            f"{generate_text(k, 70, 'bb')} {PASSAGE}\n\nMIT License",
            "bb",
            "books",
        )
        for k in range(20)
    ]
    create_documents_df(spark, [*EDGE_CASE_ROWS, *copies, *quoting]).write.parquet(
        f"{path}/documents.parquet"
    )
    small_table(spark, [(1, PASSAGE)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    url = "concat('https://example.', elt(int(id % 3) + 1, 'org', 'com', 'net'), if(id % 2 = 0, '/de/', '/es/'), id)"
    spark.range(90).selectExpr("id AS page_id", f"{url} AS url").write.parquet(
        f"{path}/pages.parquet"
    )
    return path


def run_with_shuffle_loss(spark, action):
    """Run an action, making Spark forget all shuffle outputs at every second job. Also count those losses."""
    context, losses = spark.sparkContext._jsc.sc(), 0
    scheduler = context.dagScheduler()
    outputs = context.env().mapOutputTracker()
    due = scheduler.numTotalJobs() + 2
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(action)
        while wait([running], timeout=0.005).not_done:
            if scheduler.numTotalJobs() >= due:
                losses += outputs.shuffleStatuses().nonEmpty()
                outputs.removeOutputsOnExecutor(context.env().executorId())
                due = scheduler.numTotalJobs() + 2
    return running.result(), losses


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_survives_lost_shuffle_outputs(spark, configure, tokenizer, folder, job):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def decisions():
        result = job(spark, folder)
        return sorted(
            map(
                str,
                result.select(
                    [name for name, kind in result.dtypes if kind != "double"]
                ).collect(),
            )
        )

    disturbed, losses = run_with_shuffle_loss(spark, decisions)
    assert losses and disturbed == decisions()
