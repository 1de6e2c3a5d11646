"""Pack documents into training sequences in Hilbert curve order, so that adjacent documents are similar."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from shardfit.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    rebatch_by_bytes,
    run_offsets,
    splitmix64_hash,
    span_indices,
    from_binary_array,
)
from shardfit.llm.documents import KEY_COLUMNS, KEY_SCHEMA, doc_key_exprs, text_or_empty
from shardfit.llm.ordering import with_running_total
from shardfit.llm.staging import require_positive, broadcast_object, staged
from shardfit.llm.tokens import ENCODING_BYTES, Encoding

_KEY_BITS = 60
_ENCODED_SCHEMA = (
    f"{KEY_SCHEMA}, doc_id long, curve_key long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, curve_key long"


def pack_documents(
    docs: DataFrame,
    length: int = 4096,
    encoding: Encoding = Encoding(),
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order, split every ``length`` tokens, and return the pieces.

    Each document's token count vector is reduced to ``dimensions`` by a hash-based random projection, and the Hilbert
    index of the result is its ``curve_key``. Texts are tokenized once and their token ids are range-sorted once. All
    sequences except the last are full.

    Each piece has ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens, ``length``, ``ids`` as
    little-endian uint32, ``sequence_id`` and its ``offset`` in that sequence. Null or empty text yields only the end
    token, and long text spans several sequences. Ties are broken by ``doc_id``, nulls last; duplicate rows are each
    packed. Other columns are ignored, and empty input gives no pieces.
    """
    require_positive(length=length)
    if not 2 <= dimensions <= 12:
        raise ValueError(f"dimensions must be from 2 to 12, got {dimensions}")
    encoder = encoding.encoder()
    get_encoder = broadcast_object(docs.sparkSession, encoder)
    id_type = encoder.id_type
    bits = _KEY_BITS // dimensions

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, ENCODING_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            # Coordinates are approximately standard normal, so the logistic function spreads them over the grid.
            grid_coords = ((1 << bits) - 1) / (
                1 + np.exp(-1.7 * _random_projection(ids, offsets, dimensions, seed))
            )
            new_columns = {
                "curve_key": hilbert_keys(grid_coords, bits),
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
            yield pa.record_batch(
                {name: batch[name] for name in [*KEY_COLUMNS, "doc_id"]} | new_columns
            )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch, length, id_type)
            for batch in rebatch_by_bytes(batches, column="ids")
        )

    texts = docs.select(
        *doc_key_exprs(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    encoded = staged(
        texts.mapInArrow(encode_batches, _ENCODED_SCHEMA).withColumn(
            "row_id", monotonically_increasing_id()
        )
    )
    payload_bytes = col("doc_tokens") * id_type.itemsize
    sorted_docs = with_running_total(
        encoded,
        ["curve_key", *KEY_COLUMNS, "row_id"],
        "doc_tokens",
        "position",
        payload_bytes,
    )
    return sorted_docs.drop(*KEY_COLUMNS, "row_id").mapInArrow(
        split_batches, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces per ``sequence_id`` into ``n_tokens``, ``ids`` padded to ``length``, and piece offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(ids, lit(4 * length), lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute Hilbert indices of grid points, given one row of ``bits``-bit coordinates per axis (Skilling, 2004)."""
    axes = points.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> bit) & 1
    # The interleaved bits are Gray-coded; decode them to get the Hilbert index.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


def _random_projection(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Project L2-normalized vectors of square-root token counts, using random signs derived from token hashes."""
    doc_lengths = np.diff(offsets)
    doc_token_keys = np.repeat(np.arange(len(doc_lengths)) << 32, doc_lengths)
    doc_token_keys |= ids
    doc_token_keys.sort()
    run_bounds = run_offsets(doc_token_keys)
    doc_indices, tokens = np.divmod(doc_token_keys[run_bounds[:-1]], 1 << 32)
    weights = np.sqrt(np.diff(run_bounds) / doc_lengths[doc_indices])
    sign_bits = splitmix64_hash(tokens, seed)
    signed_weights = (
        np.where(sign_bits >> axis & 1, weights, -weights) for axis in range(dimensions)
    )
    return np.array(
        [np.bincount(doc_indices, axis_weights) for axis_weights in signed_weights]
    )


def _split_into_pieces(
    batch: pa.RecordBatch, length: int, id_type: np.dtype
) -> pa.RecordBatch:
    doc_starts = batch["position"].to_numpy()
    doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
    piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
    doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
    sequence_ids = span_indices(doc_starts // length, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
    piece_lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * length) - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_lengths,
            "ids": to_binary_array(
                from_binary_array(batch["ids"], id_type)[0].astype("<u4"),
                sizes_to_offsets(piece_lengths),
            ),
            "doc_tokens": batch["doc_tokens"].take(doc_indices),
            "sequence_id": sequence_ids,
            "offset": piece_starts - sequence_ids * length,
            "curve_key": batch["curve_key"].take(doc_indices),
        }
    )
