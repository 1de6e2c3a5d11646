"""Read and write a corpus as grammar-compressed token ids.

The files are Parquet with one row per shard. Each shard holds whole documents, consecutive in ``doc_id`` order:

* ``key_range`` and ``first_token`` define the shard order; the latter is the shard's token offset within its range.
* ``n_tokens`` is the shard's token count, and ``doc_ids`` and ``doc_sizes`` list its documents.
* ``rules`` and ``sequence`` hold the symbols of its :class:`~shardfit.llm.grammar.Grammar`, as little-endian integers
  of ``symbol_bytes`` bytes; ``terminals``, ``lengths`` and ``marks`` hold the remaining fields as 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, octet_length

from shardfit.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    rebatch_by_bytes,
    run_offsets,
)
from shardfit.llm.documents import KEY_COLUMNS, doc_key_exprs, text_or_empty
from shardfit.llm.grammar import Grammar
from shardfit.llm.ordering import total_before_range, with_key_ranges
from shardfit.llm.staging import BATCH_BYTES, require_positive, broadcast_object
from shardfit.llm.tokens import ENCODING_BYTES, Encoding
from shardfit.training.transport import arrow_batch_limit

_SHARDS_SCHEMA = (
    "key_range int, first_token long, n_tokens long, doc_ids array<long>, doc_sizes array<long>, symbol_bytes long, "
    "rules binary, sequence binary, terminals binary, lengths binary, marks binary"
)
_SYMBOL_PARTS = ("rules", "sequence")
_NUMBER_PARTS = ("terminals", "lengths", "marks")

# Rows are megabytes each, so Parquet must check the size after every row to keep row groups and read batches small.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    encoding: Encoding = Encoding(),
    shard_bytes: int = ENCODING_BYTES,
) -> None:
    """Tokenize all documents and write them to a new directory in ``doc_id`` order, with a Re-Pair grammar per shard.

    A shard covers at most ``shard_bytes`` of text, or one larger document. Null or empty text encodes to just the
    end-of-document token. Null ids sort last, ties on id are broken by text hash, and duplicate rows are preserved.
    Other columns are ignored. Empty input produces a directory with no shards.
    """
    require_positive(shard_bytes=shard_bytes)
    get_encoder = broadcast_object(docs.sparkSession, encoding.encoder())

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_token = 0
        for shard in rebatch_by_bytes(batches, shard_bytes):
            ids, offsets = get_encoder().encode(shard["text"])
            grammar = Grammar.of(ids)
            shard_bounds = np.array([0, len(shard)])
            columns = {
                "key_range": shard["key_range"][:1],
                "first_token": [first_token],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_array(shard["doc_id"], shard_bounds),
                "doc_sizes": to_list_array(np.diff(offsets), shard_bounds),
                "symbol_bytes": [grammar.sequence.itemsize],
            }
            columns |= {
                field: [getattr(grammar, field).tobytes()] for field in _SYMBOL_PARTS
            }
            columns |= {
                field: [getattr(grammar, field).astype("<u4").tobytes()]
                for field in _NUMBER_PARTS
            }
            yield pa.record_batch(columns)
            first_token += len(ids)

    texts = docs.select(
        *doc_key_exprs(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    ranged_df, n_ranges = with_key_ranges(texts, KEY_COLUMNS, octet_length("text"))
    sorted_df = (
        ranged_df.repartitionById(n_ranges, "key_range")
        .sortWithinPartitions(KEY_COLUMNS)
        .drop(*KEY_COLUMNS)
    )
    with arrow_batch_limit(docs.sparkSession, max(shard_bytes, BATCH_BYTES)):
        sorted_df.mapInArrow(compress_shards, _SHARDS_SCHEMA).write.options(
            **_FILE_OPTIONS
        ).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Decode all documents, or only those in ``doc_ids`` without decompressing the rest of their shards.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(path)
    shards = shards.withColumn(
        "first_token", col("first_token") + total_before_range(shards, "n_tokens")
    )
    if doc_ids is not None:
        shards = shards.where(
            exists("doc_ids", lambda doc_id: doc_id.isin(list(doc_ids)))
        )

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            shard_doc_ids = shard["doc_ids"].values
            doc_indices = np.arange(len(shard_doc_ids))
            if doc_ids is not None:
                doc_indices = np.flatnonzero(
                    pc.is_in(shard_doc_ids, pa.array(doc_ids, pa.int64()))
                )
            for run in np.split(
                doc_indices,
                run_offsets(doc_indices - np.arange(len(doc_indices)))[1:-1],
            ):
                yield _decode_documents(shard, run[0], run[-1] + 1)

    return shards.mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _decode_documents(shard: pa.StructScalar, start: int, stop: int) -> pa.RecordBatch:
    symbol_dtype = f"<u{shard['symbol_bytes'].as_py()}"
    grammar = Grammar(
        **{
            field: np.frombuffer(shard[field].as_buffer(), symbol_dtype)
            for field in _SYMBOL_PARTS
        },
        **{
            field: np.frombuffer(shard[field].as_buffer(), "<u4")
            for field in _NUMBER_PARTS
        },
    )
    offsets = sizes_to_offsets(shard["doc_sizes"].values.to_numpy())[start : stop + 1]
    ids = grammar.read(offsets[0], offsets[-1])
    return pa.record_batch(
        {
            "doc_id": shard["doc_ids"].values[start:stop],
            "start": shard["first_token"].as_py() + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets - offsets[0]),
        }
    )
