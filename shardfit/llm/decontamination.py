"""Benchmark decontamination by latent semantic retrieval.

Documents and benchmark items are split into short overlapping passages and weighted by corpus-wide TF-IDF. A
randomised SVD of all passages defines a latent space, in which each corpus passage is queried by cosine similarity
against a vector index of benchmark passages. Candidates are then verified by longest common subsequence and answer
matching, as configured by :class:`~shardfit.llm.leaks.LeakSearchConfig`. Paraphrase detection relies on this retrieval
alone. Verbatim quotes are also looked up by hash, so none are missed.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    sort_array,
)

from shardfit.llm.arrays import rebatch_by_bytes
from shardfit.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    left_join_by_key,
    select_keyed_texts,
    text_or_empty,
    anti_join_by_key,
)
from shardfit.llm.latent import compute_idf, right_singular_vectors
from shardfit.llm.leaks import BenchmarkPage, LeakSearchConfig
from shardfit.llm.passages import PassageReader
from shardfit.llm.staging import BATCH_BYTES, broadcast_object
from shardfit.operators.lookups import small_table
from shardfit.storage import new_checkpoint_path
from shardfit.training.transport import arrow_batch_limit

log = logging.getLogger(__name__)

_LEAKS_SCHEMA = (
    f"{KEY_SCHEMA}, item_id long, overlap double, answer_found boolean, cosine double"
)

# Bytes of text per search batch, roughly one block of passages.
_SEARCH_BATCH_BYTES = 3 << 19

# Row norm of a benchmark passage in the SVD input matrix. Corpus passages have a norm of at most 1.
_BENCHMARK_WEIGHT = 0.5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document key and leaked ``item_id``, with ``overlap``, ``answer_found`` and latent ``cosine``.

    ``benchmark`` has columns ``item_id``, ``text`` and optionally ``answer``. Case, punctuation and layout are ignored.
    ``cosine`` is null for quotes found only by hash lookup. Logs the number of items that are too short to search for
    (see :func:`find_unsearchable_items`).
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    reader = broadcast_object(spark, PassageReader())
    checkpoint_path = new_checkpoint_path(spark, "leaks")
    small_table(spark, [], _LEAKS_SCHEMA).write.parquet(checkpoint_path)
    with arrow_batch_limit(spark, BATCH_BYTES):
        for pages in batched(
            _iter_indexed_pages(texts, benchmark, reader, config), config.pages_per_scan
        ):
            texts.mapInArrow(
                _searcher(broadcast_object(spark, pages), reader), _LEAKS_SCHEMA
            ).write.mode("append").parquet(checkpoint_path)
    return spark.read.schema(_LEAKS_SCHEMA).parquet(checkpoint_path)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted leaked ``item_ids``, and their maximum ``overlap`` and ``cosine``.

    Documents and items whose text is null or has no words never match. The overlap threshold is inclusive. Duplicate
    items are all listed, null item ids are omitted from the list, and duplicate rows get the same result. Other columns
    are preserved. Empty input gives empty output, and an empty benchmark marks every document as clean.
    """
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy(KEY_COLUMNS)
    return left_join_by_key(
        docs,
        leaks_by_doc.agg(
            item_ids, *(F.max(name).alias(name) for name in ("overlap", "cosine"))
        ),
    ).withColumns(
        {
            "contaminated": col("overlap").isNotNull(),
            "item_ids": coalesce("item_ids", array().cast("array<long>")),
            "overlap": coalesce("overlap", lit(0.0)),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, leaving the columns unchanged."""
    return anti_join_by_key(docs, find_leaks(docs, benchmark, config))


def find_unsearchable_items(
    benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the benchmark rows with fewer than ``config.min_words`` words. Documents are not checked against these."""
    reader = broadcast_object(benchmark.sparkSession, PassageReader())

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(reader().terms(texts)[1]))

    return benchmark.where(count_words(text_or_empty()) < config.min_words)


def _iter_indexed_pages(
    texts: DataFrame,
    benchmark: DataFrame,
    reader: Callable[[], PassageReader],
    config: LeakSearchConfig,
) -> Iterator[BenchmarkPage]:
    """Yield benchmark pages, each indexed in a latent space fitted on its own passages and the whole corpus.

    Corpus passages are downweighted so that their total weight is capped at the page's passage count.
    """
    spark, num_unsearchable = texts.sparkSession, 0
    idf, num_corpus_passages = compute_idf(texts.select("text"), reader)
    for items in _iter_benchmark_pages(benchmark, config.page_bytes):
        page = BenchmarkPage(items, reader(), idf, config)
        num_unsearchable += page.unsearchable
        if num_page_passages := len(page.texts.slots):
            benchmark_rows = [(item.text, _BENCHMARK_WEIGHT) for item in page.items]
            weighted = texts.select(
                "text",
                lit(
                    math.sqrt(
                        num_page_passages / max(num_corpus_passages, num_page_passages)
                    )
                ).alias("weight"),
            )
            weighted = weighted.union(
                small_table(
                    spark, benchmark_rows, "text string, weight double"
                ).coalesce(1)
            )
            page.index_probes(
                right_singular_vectors(weighted, reader, page.space, config.rank), idf
            )
            yield page
    if num_unsearchable:
        log.warning(
            "%d benchmark items have under %d words and were not searched for",
            num_unsearchable,
            config.min_words,
        )


def _searcher(
    pages: Callable[[], Sequence[BenchmarkPage]], reader: Callable[[], PassageReader]
) -> Callable:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_types = dict.fromkeys([*KEY_COLUMNS, "item_id"], pa.int64())
        row_type = pa.struct(
            key_types
            | {
                "overlap": pa.float64(),
                "answer_found": pa.bool_(),
                "cosine": pa.float64(),
            }
        )
        for batch in rebatch_by_bytes(batches, _SEARCH_BATCH_BYTES):
            passages = reader().read(batch["text"])
            leaks = chain.from_iterable(page.leaks(passages) for page in pages())
            rows = [
                (*(batch[name][row_index].as_py() for name in KEY_COLUMNS), *leak)
                for row_index, *leak in leaks
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return search_partition


def _iter_benchmark_pages(benchmark: DataFrame, page_bytes: int) -> Iterator[list[Row]]:
    """Stream the distinct benchmark items to the driver in deterministic order, one size-bounded page at a time."""
    answer = (
        coalesce(col("answer").cast("string"), lit(""))
        if "answer" in benchmark.columns
        else lit("")
    )
    items = benchmark.select(
        col("item_id").cast("long"),
        text_or_empty().alias("text"),
        answer.alias("answer"),
    )
    items = items.withColumn("size", octet_length("text") + octet_length("answer") + 16)
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    partitioned = items.repartitionByRange(
        total_bytes // page_bytes + 1, *items.columns
    ).distinct()
    page, buffered_bytes = [], 0
    for item in partitioned.sortWithinPartitions(items.columns).toLocalIterator():
        if page and buffered_bytes + item.size > page_bytes:
            yield page
            page, buffered_bytes = [], 0
        page.append(item)
        buffered_bytes += item.size
    if page:
        yield page
