"""Predefined corpus jobs. Each applies one operator to a full table in a data directory, usually ``documents``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from shardfit.llm.decontamination import mark_contamination
from shardfit.llm.documents import read_benchmark, read_documents, text_or_empty
from shardfit.llm.jaccard import find_near_duplicate_groups
from shardfit.llm.language import fit_language_model
from shardfit.llm.licenses import fit_license_classifier
from shardfit.llm.packing import pack_documents
from shardfit.llm.quality import judge_by_own_bands
from shardfit.llm.sharding import assign_shards
from shardfit.llm.suffix_dedup import remove_repeated_strings
from shardfit.llm.token_files import read_token_files, write_token_files
from shardfit.llm.urls import classify_urls, build_url_rules
from shardfit.llm.window_dedup import remove_repeated_windows
from shardfit.sources.tables import table_path
from shardfit.storage import new_checkpoint_path


def held_out() -> Column:
    """Flag the 25% of documents excluded from language model training. Rows with a null id are not held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and a hash of the remaining bytes."""
    return remove_repeated_strings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and return a hash of the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = remove_repeated_windows(read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``benchmark`` items that each document quotes or paraphrases."""
    flagged_df = mark_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return flagged_df.select("doc_id", "contaminated", "item_ids", "overlap", "cosine")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families named in each document's notices."""
    docs = read_documents(spark, data_dir)
    scanned_df = fit_license_classifier(docs).scan(docs)
    return scanned_df.select(
        "doc_id", "license", "probability", "licenses", "n_notices", "n_unconfirmed"
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words and repetitions per document, and accept those with a typical compression ratio for their length."""
    return judge_by_own_bands(read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.where(~held_out()))
    return model.identify(docs).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, stratified by source."""
    manifest_df = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(
        manifest_df, 16, identity=("doc_id", "size", "text_crc32")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def grammar_token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as grammar-compressed token ids, then read it back and summarize each document."""
    output_dir = output or new_checkpoint_path(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def hilbert_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 4096 token ids and return the position of each document chunk."""
    return build_piece_report(pack_documents(read_documents(spark, data_dir)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL in ``pages`` using five rules, falling back to a model trained on their labels."""
    rules = build_url_rules(
        spark,
        allow=["org/", "com/fr/"],
        block=["example.org/es/", "example.org/en/1", "com/de/"],
    )
    classified_df = classify_urls(
        spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url"),
        rules,
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "score", "probability"
    )


def build_piece_report(chunks_df: DataFrame) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
