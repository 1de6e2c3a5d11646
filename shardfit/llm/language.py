"""Language identification by kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share. It is
normalized so that a text has similarity 1 with itself. N-grams are hashed into a fixed number of slots, which turns
a block of kernel values into a matrix product. The Nystrom method expresses each language's one-vs-rest function
in terms of a few landmark texts, so training aggregates one small linear system over all labeled texts.

A function's output is near 1 for a text in its language and near 0 for one that resembles no landmark. The maximum
output therefore separates known from unknown languages, even if the model was trained on very few.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    nvl,
    octet_length,
    percentile,
    posexplode,
    row_number,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from shardfit.llm.arrays import byte_sizes, split_by_size, sizes_to_offsets
from shardfit.llm.documents import text_or_empty
from shardfit.llm.staging import BATCH_BYTES, nested_literal, require_positive, staged
from shardfit.llm.sums import sum_over_tasks
from shardfit.operators.lookups import broadcast_if_small
from shardfit.training.transport import arrow_batch_limit

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, output: double>"
_BLOCK_BYTES = 1 << 17
_BLOCK_TEXTS = 128
_PIECE_BYTES = 1 << 13
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Regression outputs lie near 0 and 1. With this softmax scale, a clear match scores over 0.99 and a two-way tie 0.5.
_INVERSE_TEMPERATURE = 10.0

# Hold out every nth text to calibrate outputs on unseen texts in the known languages.
_HOLDOUT_STRIDE = 5

# A text is in a known language if its output reaches this fraction of the 10th percentile of holdout outputs.
_KNOWN_FRACTION = 0.5

# Round holdout outputs to this many decimals to bound the size of the histogram used for the percentile.
_OUTPUT_DECIMALS = 4

# Each task returns megabytes of sums regardless of input size, so coalesce small partitions up to this much text.
_TASK_BYTES = 1 << 25

# Size of one text's hash, rank and copy count in a broadcast hash table, measured in numeric values.
_NOTE_VALUES = 8

# Maximum number of 0/1 values that can be summed without overflowing a uint8.
_SUMMED_SLOTS = 255


@dataclass(frozen=True)
class SpectrumKernel:
    """Case-insensitive presence of character n-grams up to ``max_length``, hashed into ``2 ** slot_bits`` slots."""

    max_length: int = 4
    slot_bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield blocks of a binary feature matrix with one row per text."""
        for span in split_by_size(
            byte_sizes(texts) + _BLOCK_BYTES // _BLOCK_TEXTS, _BLOCK_BYTES
        ):
            raw_texts = texts.slice(*span).cast(pa.large_binary()).to_pylist()
            padded = [
                f" {text.decode(errors='replace').lower()} " for text in raw_texts
            ]
            code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
            offsets = sizes_to_offsets(np.fromiter(map(len, padded), np.int64))
            features = np.zeros((len(padded), 1 << self.slot_bits), np.uint8)
            for start in range(0, len(code_points), _BLOCK_BYTES):
                stop = start + _BLOCK_BYTES + self.max_length - 1
                self._mark(
                    features.ravel(),
                    code_points[start:stop],
                    np.diff(np.clip(offsets, start, stop)),
                )
            yield features

    def _mark(
        self, features: np.ndarray, code_points: np.ndarray, lengths: np.ndarray
    ) -> None:
        row_starts = np.repeat(np.arange(len(lengths)) << self.slot_bits, lengths)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(self.max_length):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
            ) * _HASH_MULTIPLIER
            within_text = row_starts[offset:] == row_starts[: len(hashes)]
            features[
                (row_starts[offset:] + (hashes >> (32 - self.slot_bits)))[within_text]
            ] = 1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the landmark features times their dual coefficients, with one row per slot and one column per
    language. A text whose maximum regression output is below ``min_output`` is in an unknown language.
    """

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray
    min_output: float = _KNOWN_FRACTION

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 to 1, both computed solely from the full ``text``.

        Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
        Ties are broken alphabetically. All rows are preserved, and empty input gives empty output.
        """
        prediction = self._prediction()
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.45,
    ) -> DataFrame:
        """Filter to rows in one of ``languages`` (default: all known languages) that score at least ``min_score``.

        The default threshold keeps texts that are tied between two known languages. Texts that resemble no known
        language are always dropped. Thresholds are inclusive.
        """
        prediction = self._prediction(by_pieces=True)
        allowed_languages = list(self.languages if languages is None else languages)
        is_confident = (prediction["score"] >= min_score) & (
            prediction["output"] >= self.min_output
        )
        return docs.where(
            prediction["lang_pred"].isin(allowed_languages) & is_confident
        )

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the regression outputs, with one row per text and one column per language."""
        # A column of ones counts each text's n-grams in the same matrix product.
        weights = np.column_stack(
            [self.weights, np.ones(len(self.weights), np.float32)]
        )
        sums = np.vstack(
            [
                block.astype(np.float32) @ weights
                for block in self.kernel.presence(texts)
            ]
        )
        return (sums[:, :-1] / np.sqrt(sums[:, -1:])).astype(np.float64)

    def _output_by_pieces(self, text: bytes) -> float:
        """Average the maximum output over chunks, since a long text in any script fills most hash slots by chance."""
        edges = np.linspace(0, len(text), len(text) // _PIECE_BYTES + 2).astype(
            np.int64
        )
        return (
            self.outputs(
                pa.array([text[start:stop] for start, stop in pairwise(edges)])
            )
            .max(axis=1)
            .mean()
        )

    def _prediction(self, by_pieces: bool = False) -> Column:
        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), lit(0.0)).cast(
                _PREDICTION_SCHEMA
            )

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            outputs = self.outputs(texts)
            max_outputs = outputs.max(axis=1)
            scores = 1 / np.exp(
                _INVERSE_TEMPERATURE * (outputs - max_outputs[:, None])
            ).sum(axis=1)
            for row in np.flatnonzero(by_pieces & (byte_sizes(texts) > _PIECE_BYTES)):
                max_outputs[row] = self._output_by_pieces(
                    texts[row].as_buffer().to_pybytes()
                )
            contains_letter = pc.match_substring_regex(texts, r"\pL")
            labels = pc.if_else(
                contains_letter,
                pa.array(self.languages).take(outputs.argmax(axis=1)),
                UNDETERMINED,
            )
            values = (
                pc.if_else(contains_letter, value, 0.0)
                for value in (scores, max_outputs)
            )
            return pa.StructArray.from_arrays(
                [labels, *values], ["lang_pred", "score", "output"]
            )

        return predict(text_or_empty())


def has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    kernel: SpectrumKernel = SpectrumKernel(),
    rows_per_language: int = 2000,
    landmarks: int = 384,
    ridge: float = 0.03,
    landmarks_per_language: int = 4,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit a classifier on all rows with a non-null ``lang`` and a letter in ``text``. Duplicates count once.

    The training set is augmented with a short excerpt of each text so that the model also handles short inputs.

    :param rows_per_language: cap on a language's total sample weight, in rows. The weight is split evenly among all
        its texts, so that common languages do not dominate rare ones.
    :param landmarks: number of training texts that form the model's basis, split evenly among the languages.
    :param landmarks_per_language: minimum number of landmarks per language, regardless of the number of languages.
    :param max_languages: limit on distinct ``lang`` values, since a task holds four bytes per landmark and slot.
    """
    require_positive(
        rows_per_language=rows_per_language, landmarks=landmarks, ridge=ridge
    )
    require_positive(
        landmarks_per_language=landmarks_per_language, max_languages=max_languages
    )
    labeled_df = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    labeled_df = labeled_df.where(col("lang").isNotNull() & has_letter())
    labeled_df = labeled_df.withColumn("print", xxhash64("text"))
    agg_exprs = count("*").alias("copies"), F.sum(octet_length("text")).alias("bytes")
    fingerprints_df = staged(labeled_df.groupBy("lang", "print").agg(*agg_exprs))
    sizes = dict(
        fingerprints_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(sizes) > max_languages:
        raise ValueError(
            f"lang has more values than max_languages, which is {max_languages}"
        )
    if not sizes:
        return LanguageModel(
            kernel, (), np.zeros((1 << kernel.slot_bits, 0), np.float32)
        )
    texts_df = _with_copy_count_and_rank(
        labeled_df, fingerprints_df, sizes, rows_per_language
    )
    rank = col("place")
    is_holdout = col("place") % _HOLDOUT_STRIDE == 0
    is_landmark = rank - floor(rank / _HOLDOUT_STRIDE) <= max(
        landmarks // len(sizes), landmarks_per_language
    )
    landmarks_df = texts_df.where(
        is_landmark & ~is_holdout & (rank <= rows_per_language)
    )
    bitsets = _collect_presence_bitsets(landmarks_df.distinct(), kernel)
    languages = tuple(sizes)
    n_landmarks = len(bitsets)
    shape = 2, n_landmarks, n_landmarks + len(languages)
    class_weights = np.minimum(rows_per_language / np.array(list(sizes.values())), 1.0)

    def accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        by_slot = np.unpackbits(np.ascontiguousarray(bitsets.T), axis=0)
        norms = np.sqrt(np.bitwise_count(bitsets).sum(axis=1))
        for batch in batches:
            overlaps = np.array(
                [
                    _landmark_overlaps(row, by_slot)
                    for block in kernel.presence(batch["text"])
                    for row in block
                ]
            )
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            weighted = np.hstack([overlaps / norms, np.eye(len(languages))[labels]])
            weighted *= np.sqrt(class_weights[labels] / batch["copies"].to_numpy())[
                :, None
            ]
            for split, total in enumerate(sums):
                rows = weighted[np.asarray(batch["held_out"]) == split]
                total += rows[:, :n_landmarks].T @ rows
        return sums

    def fit_from_sums(sums: np.ndarray) -> LanguageModel:
        basis = _normalize_rows(np.unpackbits(bitsets, axis=1))
        dual_coef = _solve_nystrom_ridge(
            basis @ basis.T, sums[:, :n_landmarks], sums[:, n_landmarks:], ridge
        )
        return LanguageModel(kernel, languages, basis.T @ dual_coef.astype(np.float32))

    min_tasks = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        sum(sizes.values()) // 256 + 1,
    )
    n_tasks = max(
        min_tasks, fingerprints_df.agg(F.sum("bytes")).first()[0] // _TASK_BYTES
    )
    texts_df = (
        texts_df.repartition(n_tasks)
        if labeled_df.rdd.getNumPartitions() < min_tasks
        else texts_df.coalesce(n_tasks)
    )
    excerpt = substring(
        "text", (length("text") / 2).cast("int"), (8 + rank % 56).cast("int")
    )
    text_and_excerpt = posexplode(array("text", excerpt)).alias("example", "text")
    examples = texts_df.select(
        "lang", "print", "copies", is_holdout.alias("held_out"), text_and_excerpt
    )
    with arrow_batch_limit(docs.sparkSession, BATCH_BYTES):
        train_sums, holdout_sums = sum_over_tasks(
            examples, accumulate_normal_equations, shape, n_tasks
        )
        p10 = _output_lower_decile(
            fit_from_sums(train_sums),
            examples.where(col("held_out") & has_letter()),
            class_weights,
        )
    return replace(
        fit_from_sums(train_sums + holdout_sums),
        min_output=_KNOWN_FRACTION * (1.0 if p10 is None else p10),
    )


def _with_copy_count_and_rank(
    df: DataFrame, fingerprints_df: DataFrame, sizes: dict[str, int], top_k: int
) -> DataFrame:
    """Add each text's occurrence count (``copies``) and a deterministic hash-based rank (``place``).

    The ``top_k`` lowest hashes per language are the landmark candidates and are numbered from 1. All other texts
    get a higher rank derived from the hash alone, so that no task has to sort an entire language.
    """
    sample_rates = nested_literal(
        {lang: (1.5 * top_k + 30) / size for lang, size in sizes.items()},
        "map<string,double>",
    )
    sample_key = shiftrightunsigned("print", 11)
    sampled_df = fingerprints_df.where(
        sample_key / float(1 << 53) < sample_rates[col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key, "print"))
    ranks_df = sampled_df.select("lang", "print", rank.alias("place")).where(
        col("place") <= top_k
    )
    lookup_df = staged(
        fingerprints_df.where("copies > 1")
        .drop("bytes")
        .join(ranks_df, ["lang", "print"], "full")
    )
    joined_df = df.join(
        broadcast_if_small(lookup_df, _NOTE_VALUES), ["lang", "print"], "left"
    )
    return joined_df.withColumns(
        {
            "place": coalesce("place", top_k + 1 + sample_key),
            "copies": nvl("copies", lit(1)),
        }
    )


def _landmark_overlaps(presence: np.ndarray, by_slot: np.ndarray) -> np.ndarray:
    """Count the slots a text shares with each landmark, divided by the square root of the text's slot count."""
    slots = np.flatnonzero(presence.view(bool))
    overlaps = np.zeros(by_slot.shape[1])
    for start in range(0, len(slots), _SUMMED_SLOTS):
        overlaps += by_slot.take(slots[start : start + _SUMMED_SLOTS], axis=0).sum(
            axis=0, dtype=np.uint8
        )
    return overlaps / np.sqrt(len(slots))


def _output_lower_decile(
    model: LanguageModel, examples: DataFrame, class_weights: np.ndarray
) -> float | None:
    """Return the 10th percentile of the output over distinct examples, weighted by their language's class weight."""
    outputs_df = examples.withColumn(
        "output", model._prediction(by_pieces=True)["output"]
    )
    distinct_df = outputs_df.groupBy("lang", "print", "example").agg(
        F.min("output").alias("output")
    )
    weights = nested_literal(
        dict(zip(model.languages, class_weights / class_weights.min(), strict=True)),
        "map<string,double>",
    )
    bins = distinct_df.groupBy(F.round("output", _OUTPUT_DECIMALS).alias("output"))
    histogram_df = bins.agg(
        F.round(F.sum(weights[col("lang")])).cast("long").alias("votes")
    )
    return histogram_df.agg(percentile("output", 0.1, col("votes"))).first()[0]


def _collect_presence_bitsets(df: DataFrame, kernel: SpectrumKernel) -> np.ndarray:
    """Collect texts to the driver as bitsets, whose size is independent of text length."""

    @arrow_udf("binary")
    def to_bitsets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(row).tobytes()
                for block in kernel.presence(texts)
                for row in block
            ],
            pa.binary(),
        )

    return np.array(
        [
            np.frombuffer(row[0], np.uint8)
            for row in sorted(df.select(to_bitsets("text")).collect())
        ]
    )


def _normalize_rows(presence: np.ndarray) -> np.ndarray:
    rows = presence.astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows


def _solve_nystrom_ridge(
    landmark_kernel: np.ndarray, gram: np.ndarray, moments: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve ridge regression on Nystrom features, dropping near-zero eigenvalues from near-duplicate landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    whitener = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    return whitener @ np.linalg.solve(
        whitener.T @ gram @ whitener + ridge * np.eye(is_significant.sum()),
        whitener.T @ moments,
    )
