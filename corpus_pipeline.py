"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that receives the full output of the previous stage. All stages
but the last preserve the ``documents`` schema, including extra columns. Every stage returns empty output for empty
input and accepts null ids and texts of any length; see :mod:`shardfit.llm.documents`.

``spark-submit corpus_pipeline.py INPUT OUTPUT`` runs the pipeline, resuming from the last checkpoint if one exists.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, inline, length, struct, when

from shardfit.llm.decontamination import drop_contaminated
from shardfit.llm.documents import read_benchmark, read_documents
from shardfit.llm.jaccard import drop_near_duplicates
from shardfit.llm.language import fit_language_model, has_letter
from shardfit.llm.packing import pack_documents
from shardfit.llm.staging import staged, load_or_run_stage
from shardfit.llm.window_dedup import remove_repeated_windows
from shardfit.operators.lookups import small_table
from shardfit.session import start_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep the texts it identifies with confidence.

    Texts that are null, contain no letters or match no known language are dropped. A missing ``lang`` alone does not
    drop a document. If no document is labelled, only null texts and texts without letters are dropped.
    """
    model = fit_language_model(docs)
    return model.keep(docs) if model.languages else docs.where(has_letter())


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` in each group.

    Null texts and texts without words are never grouped. Ties on id and text go to the smallest hash of all columns.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 20-word windows after their first occurrence, and update ``n_chars``.

    Documents that lose all their words are dropped. Those that lose none, including null and empty ones, are unchanged.
    """
    deduped_df = remove_repeated_windows(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    kept_text = col("kept_text")
    n_removed = col("n_removed")
    updated_row = (
        col("row")
        .withField("text", kept_text)
        .withField("n_chars", length(kept_text).cast("long"))
    )
    output_rows = when(n_removed == 0, array("row")).when(
        n_removed < col("n_words"), array(updated_row)
    )
    return deduped_df.select(inline(output_rows))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase an item of the ``benchmark`` table in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 4096-token sequences with their token ids and checksum. An empty text yields only EOS."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under its name in ``output`` and skip completed stages.

    Raises ``ValueError`` if ``output`` belongs to another input directory. Input files must not change between runs.
    """
    origin = load_or_run_stage(
        spark,
        f"{output}/origin",
        partial(small_table, spark, [(sf_dir,)], "folder string"),
    ).first()
    if origin.folder != sf_dir:
        raise ValueError(
            f"{output} holds results for {origin.folder}, not for {sf_dir}"
        )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = load_or_run_stage(
            spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a folder that all executors share; give it again to resume"
    )
    args = parser.parse_args(argv)
    segments_df = run_with_checkpoints(start_session(), args.input, args.output)
    num_tokens, num_sequences = segments_df.agg(
        F.sum("length"), F.max("sequence_id") + 1
    ).first()
    print(f"packed {num_tokens or 0} ids into {num_sequences or 0} sequences")


if __name__ == "__main__":
    main()
