"""Readers, document keys and key-based joins for document tables.

All operators handle edge cases the same way:

* Every input row gets a result, so duplicate rows are preserved and empty input gives empty output.
* Null text is treated as an empty string. Text is never truncated.
* Documents are ordered by ``doc_id``, nulls last. Rows with the same id but different text are distinct documents,
  ordered by a hash of the text.
* Extra columns never affect the result. Output columns overwrite input columns of the same name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from shardfit.llm.staging import staged
from shardfit.operators.lookups import broadcast_if_small
from shardfit.sources.tables import table_path

KEY_COLUMNS = ["doc_rank", "doc_print"]
KEY_SCHEMA = "doc_rank long, doc_print long"
NULL_RANK = 2**63 - 1

# Size of one key in a broadcast hash table, measured in numeric values.
_KEY_VALUES = 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def doc_key_exprs() -> list[Column]:
    """Return the two key columns that identify and order documents.

    They depend only on the row's values, so they are deterministic across task retries.
    """
    rank = coalesce(col("doc_id").cast("long"), lit(NULL_RANK))
    return [
        rank.alias("doc_rank"),
        xxhash64(text_or_empty(), isnull("doc_id")).alias("doc_print"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key columns and ``text``, replacing null text with an empty string."""
    return docs.select(*doc_key_exprs(), text_or_empty().alias("text"))


def left_join_by_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join ``annotations``, which must have at most one row per document key. Unmatched documents get nulls."""
    added_columns = [name for name in annotations.columns if name not in KEY_COLUMNS]
    return (
        _wrap_in_struct(docs.drop(*added_columns))
        .join(annotations, KEY_COLUMNS, "left")
        .select("row.*", *added_columns)
    )


def anti_join_by_key(
    docs: DataFrame, exclusions: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose key is not in the materialised table ``exclusions``, with columns unchanged.

    If ``once`` is set, also deduplicate by key, keeping the row with the smallest hash over all columns. Duplicate keys
    are identified first, so the other documents are shuffled only if there are too many excluded keys to broadcast.
    """
    wrapped = _wrap_in_struct(docs)
    excluded_keys = exclusions.select(KEY_COLUMNS)
    if once:
        duplicate_keys = (
            wrapped.groupBy(KEY_COLUMNS)
            .count()
            .where(col("count") > 1)
            .select(KEY_COLUMNS)
        )
        duplicate_keys = staged(
            duplicate_keys.join(excluded_keys, KEY_COLUMNS, "left_anti")
        )
        if num_duplicate_keys := duplicate_keys.count():
            duplicates = wrapped.join(
                broadcast_if_small(duplicate_keys, _KEY_VALUES, num_duplicate_keys),
                KEY_COLUMNS,
                "left_semi",
            )
            deduplicated = duplicates.groupBy(KEY_COLUMNS).agg(
                min_by("row", xxhash64(to_json("row"))).alias("row")
            )
            return anti_join_by_key(docs, excluded_keys.union(duplicate_keys)).union(
                deduplicated.select("row.*")
            )
    return wrapped.join(
        broadcast_if_small(excluded_keys, _KEY_VALUES), KEY_COLUMNS, "left_anti"
    ).select("row.*")


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Add the key columns and nest the input columns in a struct to avoid name collisions with internal columns."""
    return docs.select(*doc_key_exprs(), struct("*").alias("row"))
