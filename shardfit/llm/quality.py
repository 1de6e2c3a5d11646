"""Quality filtering by compression ratio bands: prose compresses worse than spam but better than noise."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    min_by,
    octet_length,
    posexplode,
    rint,
    struct,
    when,
    xxhash64,
)

from shardfit.llm.arrays import (
    MAX_BATCH_BYTES,
    WordBatch,
    byte_sizes,
    split_by_size,
    to_list_array,
    sizes_to_offsets,
    span_indices,
    string_hashes,
)
from shardfit.llm.bands import (
    LENGTH_BINS_PER_OCTAVE,
    NUM_LENGTH_BINS,
    RATIO_STEPS,
    RatioHistogram,
    length_bin_centers,
)
from shardfit.llm.documents import text_or_empty
from shardfit.llm.rolling import RollingHash
from shardfit.llm.staging import nested_literal, require_positive, staged

_SYMBOLS = b"#*$%&|<>"
_MINHASH_SHINGLE_WORDS = 5

# Weights are fixed-point integers, so a text's weight can be split across its chunks and sums are order-independent.
_WEIGHT_SCALE = 1 << 24

_COLUMN_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "reason": "string",
    "compression_ratio": "double",
    "n_chunks": "long",
    "n_repetitive_chunks": "long",
    "n_incompressible_chunks": "long",
    "chunk_ratios": "array<double>",
    "family": "long",
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    :param bands: rows of (bytes, min ratio, max ratio), where a ratio is compressed size over original size. Longer
        texts compress better, so the bounds decrease with length. They are interpolated in log length between rows.
    :param chunk_bytes: the chunk size. Chunks are checked against the band for this length, which detects low-quality
        sections that the whole-text ratio averages out.
    :param max_odd_chunk_share: the maximum fraction of chunks outside their band.
    :param max_repeat_percent: the maximum percentage of words in repeated word trigrams.
    :param fitted: rows of (length bin, min ratio, max ratio) from :func:`fit_bands`, which the whole-text ratio must
        also satisfy.
    :param fitted_chunks: rows of (bytes per character, min ratio, max ratio) from :func:`fit_bands`, which narrow the
        band for chunks.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.45, 1.30),
        (256, 0.38, 0.88),
        (1 << 10, 0.30, 0.75),
        (1 << 12, 0.24, 0.68),
        (1 << 14, 0.20, 0.62),
        (1 << 16, 0.16, 0.58),
        (1 << 20, 0.12, 0.56),
    )
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50
    fitted: tuple[tuple[int, float, float], ...] = ()
    fitted_chunks: tuple[tuple[int, float, float], ...] = ()

    def band(self, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        lengths, lows, highs = zip(*sorted(self.bands), strict=True)
        log_size = np.log(np.maximum(size, 1))
        log_lengths = np.log(lengths)
        return np.interp(log_size, log_lengths, lows), np.interp(
            log_size, log_lengths, highs
        )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, quality metrics and a verdict for every row, in one scan without a shuffle.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in repeated trigrams. ``base_failed`` flags texts with too few words or too many repeated words. ``kept`` also
    requires the whole text and enough of its chunks to be within their bands; otherwise ``reason`` names the first
    failed rule.

    A null or empty text has zero counts and a null ratio, and is rejected as too short. Thresholds are inclusive. Each
    text is evaluated independently and in full, so null ids, duplicate rows and other columns have no effect. Empty
    input gives empty output.
    """
    return _apply_fitted_bands(_with_quality_metrics(docs, rules), rules)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, with their columns unchanged."""
    return docs.where(
        _band_verdict_fields(_length_bin(), _quality_verdict(rules).getField, rules)[
            "kept"
        ]
    )


def fit_bands(
    docs: DataFrame, rules: QualityRules = QualityRules(), spreads: float = 3.5
) -> QualityRules:
    """Fit narrower bands to a corpus that is mostly prose, using all documents that pass the other rules.

    Each group of duplicates and near-duplicates counts as one sample, regardless of its size. Scripts with 1, 2, 3 and
    4 bytes per character are fitted separately, each with one band per length bin and one for chunks; see
    :mod:`~shardfit.llm.bands`. A band extends ``spreads`` robust standard deviations below the typical ratio and twice
    as far above it, because a few names, numbers or foreign words make valid prose compress worse. With fewer samples,
    it stays closer to the general band.
    """
    return _fit_rules(_with_quality_metrics(docs, rules), rules, spreads)


def judge_by_own_bands(
    docs: DataFrame, rules: QualityRules = QualityRules(), spreads: float = 3.5
) -> DataFrame:
    """Equivalent to :func:`fit_bands` followed by :func:`judge_quality`, but reads the texts only once."""
    metrics_df = staged(_with_quality_metrics(docs, rules))
    return _apply_fitted_bands(metrics_df, _fit_rules(metrics_df, rules, spreads))


def _length_bin() -> Column:
    """Bin each text by bytes per character (1 to 4), then by size."""
    num_bytes, num_chars = (
        greatest(length_fn(text_or_empty()), lit(1))
        for length_fn in (octet_length, length)
    )
    char_width = F.round(num_bytes / num_chars)
    return (
        (char_width - 1) * NUM_LENGTH_BINS
        + floor(LENGTH_BINS_PER_OCTAVE * log2(num_bytes))
    ).cast("int")


def _with_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each row's ``length_class``, metrics and verdict, using all rules except the fitted bands."""
    verdicts_df = docs.select(
        "doc_id",
        _length_bin().alias("length_class"),
        _quality_verdict(rules).alias("verdict"),
    )
    return verdicts_df.select("doc_id", "length_class", "verdict.*")


def _fit_rules(
    metrics_df: DataFrame, rules: QualityRules, spreads: float
) -> QualityRules:
    require_positive(spreads=spreads)
    is_chunk, length_bins, ratio_bins, weights = _collect_histogram(metrics_df)
    scripts, length_bins = np.divmod(length_bins, NUM_LENGTH_BINS)
    text_bands, chunk_bands = [], []
    for script in np.unique(scripts).tolist():
        text_histogram, chunk_histogram = (
            RatioHistogram(
                length_bins[mask],
                ratio_bins[mask] / RATIO_STEPS,
                weights[mask] / _WEIGHT_SCALE,
            )
            for mask in (
                (scripts == script) & (is_chunk == flag) for flag in (False, True)
            )
        )
        bounds = text_histogram.bands_by_length(
            spreads, rules.band(length_bin_centers())
        ).T.tolist()
        text_bands += [
            (bin_id, *band)
            for bin_id, band in enumerate(bounds, script * NUM_LENGTH_BINS)
        ]
        if len(chunk_histogram.weights):
            chunk_bands.append(
                (
                    script + 1,
                    *chunk_histogram.band(
                        spreads, rules.band(rules.chunk_bytes)
                    ).tolist(),
                )
            )
    return replace(rules, fitted=tuple(text_bands), fitted_chunks=tuple(chunk_bands))


def _collect_histogram(metrics_df: DataFrame) -> np.ndarray:
    """Collect text and chunk weights by length bin and rounded ratio. The result does not grow with the corpus."""
    valid_df = metrics_df.where(col("kept") & col("compression_ratio").isNotNull())
    sample = struct(
        "length_class",
        concat(array("compression_ratio"), "chunk_ratios").alias("ratios"),
    )
    samples_df = (
        valid_df.groupBy("family")
        .agg(min_by(sample, xxhash64(sample)).alias("ballot"))
        .select("ballot.*")
    )
    ratios_df = samples_df.select(
        "length_class", (F.size("ratios") - 1).alias("chunks"), posexplode("ratios")
    )
    is_chunk = col("pos") > 0
    length_bin = col("length_class")
    histogram_bin = when(is_chunk, length_bin - length_bin % NUM_LENGTH_BINS).otherwise(
        length_bin
    )
    grouped = ratios_df.groupBy(is_chunk, histogram_bin, rint(col("col") * RATIO_STEPS))
    total_weight = F.sum(
        when(is_chunk, ceil(_WEIGHT_SCALE / col("chunks"))).otherwise(_WEIGHT_SCALE)
    )
    return (
        np.array(sorted(grouped.agg(total_weight).collect()), np.int64).reshape(-1, 4).T
    )


def _band_rejection_reason(
    length_bin: Column, ratio: Column, rules: QualityRules
) -> Column:
    """Return the rejection reason for a ratio outside its bin's fitted band; null if it is inside or there is no band."""
    bands = {bin_id: {"low": low, "high": high} for bin_id, low, high in rules.fitted}
    band_lookup = [bands.get(bin_id) for bin_id in range(max(bands, default=0) + 1)]
    band = get(
        nested_literal(band_lookup, "array<struct<low: double, high: double>>"),
        length_bin,
    )
    return when(ratio < band["low"], "repetitive").when(
        ratio > band["high"], "incompressible"
    )


def _band_verdict_fields(
    length_bin: Column, get_field: Callable[[str], Column], rules: QualityRules
) -> dict[str, Column]:
    """Recompute the verdict fields that depend on the fitted bands."""

    def count_outliers(
        char_width: int, low: float, high: float
    ) -> tuple[Column, Column]:
        matches_script = floor(length_bin / NUM_LENGTH_BINS) == char_width - 1
        ratios = get_field("chunk_ratios")
        outliers = F.filter(ratios, lambda ratio: ratio < low), F.filter(
            ratios, lambda ratio: ratio > high
        )
        return when(matches_script, F.size(outliers[0])), when(
            matches_script, F.size(outliers[1])
        )

    num_below = get_field("n_repetitive_chunks")
    num_above = get_field("n_incompressible_chunks")
    for band in rules.fitted_chunks:
        num_below, num_above = map(
            greatest, (num_below, num_above), count_outliers(*band)
        )
    chunk_reason = when(
        num_below + num_above > rules.max_odd_chunk_share * get_field("n_chunks"),
        "odd_chunks",
    )
    reason = coalesce(
        get_field("reason"),
        _band_rejection_reason(length_bin, get_field("compression_ratio"), rules),
        chunk_reason,
    )
    return {
        "kept": reason.isNull(),
        "reason": reason,
        "n_repetitive_chunks": num_below,
        "n_incompressible_chunks": num_above,
    }


def _apply_fitted_bands(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    verdicts_df = metrics_df.withColumns(
        _band_verdict_fields(col("length_class"), col, rules)
    )
    return verdicts_df.drop("length_class", "chunk_ratios", "family")


def _quality_verdict(rules: QualityRules) -> Column:
    require_positive(chunk_bytes=rules.chunk_bytes, bands=len(rules.bands))

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _COLUMN_TYPES.items())
    )
    def evaluate_quality(texts: pa.Array) -> pa.Array:
        parts = split_by_size(byte_sizes(texts) + 1, MAX_BATCH_BYTES)
        return pa.concat_arrays([_judge(texts.slice(*part), rules) for part in parts])

    return evaluate_quality(text_or_empty())


def _judge(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    words = WordBatch.of(texts)
    metrics = (
        _compute_word_stats(words)
        | _compute_compression_stats(raw_texts, rules)
        | {"family": _compute_minhashes(words)}
    )
    metrics["n_symbols"] = np.array(
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts]
    )
    metrics["n_dup_lines"] = np.array(
        [_count_duplicate_lines(text) for text in raw_texts]
    )
    low, high = rules.band(byte_sizes(texts))
    num_outlier_chunks = (
        metrics["n_repetitive_chunks"] + metrics["n_incompressible_chunks"]
    )
    violations = {
        "too_short": metrics["n_words"] < rules.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > rules.max_repeat_percent * metrics["n_words"],
        "repetitive": metrics["compression_ratio"] < low,
        "incompressible": metrics["compression_ratio"] > high,
        "odd_chunks": num_outlier_chunks
        > rules.max_odd_chunk_share * metrics["n_chunks"],
    }
    metrics["base_failed"] = violations["too_short"] | violations["repeated_words"]
    metrics["kept"] = ~np.any(list(violations.values()), axis=0)
    metrics["reason"] = pa.array(
        np.select(list(violations.values()), list(violations), ""), mask=metrics["kept"]
    )
    return pa.StructArray.from_arrays(
        [pa.array(metrics[name], from_pandas=True) for name in _COLUMN_TYPES],
        list(_COLUMN_TYPES),
    )


def _compute_word_stats(words: WordBatch) -> dict[str, np.ndarray]:
    text_indices, starts = words.windows(3)
    codes, base = words.codes, len(words.vocabulary)
    bigram_ids = np.unique(
        (text_indices * base + codes[starts]) * base + codes[starts + 1],
        return_inverse=True,
    )[1]
    _, trigram_ids, counts = np.unique(
        bigram_ids * base + codes[starts + 2], return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts[counts[trigram_ids] > 1, None] + np.arange(3)] = True
    return {
        "n_words": words.counts,
        "word_chars": words.sum_by_text(
            pc.utf8_length(words.vocabulary).to_numpy()[codes]
        ),
        "n_repeat_words": words.sum_by_text(is_repeated),
    }


def _compute_minhashes(words: WordBatch) -> np.ndarray:
    """Compute one MinHash per text over its word shingles. Duplicates share it, and near-duplicates almost always do."""
    num_shingles = np.maximum(words.counts - _MINHASH_SHINGLE_WORDS + 1, 1)
    starts = span_indices(words.offsets[:-1], num_shingles)
    stops = np.minimum(
        starts + _MINHASH_SHINGLE_WORDS, np.repeat(words.offsets[1:], num_shingles)
    )
    word_hashes = np.pad(string_hashes(words.vocabulary)[0].take(words.codes), (0, 1))
    return np.minimum.reduceat(
        RollingHash().of_ranges(word_hashes, starts, stops).view(np.int64),
        sizes_to_offsets(num_shingles)[:-1],
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_compression_stats(
    texts: list[bytes], rules: QualityRules
) -> dict[str, np.ndarray]:
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    size = rules.chunk_bytes
    low, high = map(float, rules.band(size))

    def compute_chunk_ratios(text: bytes) -> list[float]:
        # Align the last chunk with the end of the text, so every byte is covered by a full-size chunk.
        starts = (
            [*range(0, len(text) - size, size), len(text) - size]
            if len(text) >= size
            else []
        )
        return [len(compress(text[start : start + size])) / size for start in starts]

    ratios_by_text = [compute_chunk_ratios(text) for text in texts]
    ratios = np.concatenate(ratios_by_text)
    offsets = sizes_to_offsets(np.fromiter(map(len, ratios_by_text), np.int64))
    return {
        "compression_ratio": np.array(
            [len(compress(text)) / len(text) if text else np.nan for text in texts]
        ),
        "n_chunks": np.diff(offsets),
        "n_repetitive_chunks": np.diff(sizes_to_offsets(ratios < low)[offsets]),
        "n_incompressible_chunks": np.diff(sizes_to_offsets(ratios > high)[offsets]),
        "chunk_ratios": to_list_array(ratios, offsets),
    }
