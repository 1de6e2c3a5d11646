"""Spelling normalization: group words at edit distance 1 under a much more frequent canonical form.

The similar pairs are the language of acceptor ∘ one-edit transducer ∘ acceptor, using the vocabulary's minimal
acceptor (see :mod:`~shardfit.llm.automata`). The full acceptor is never built on one machine. Two similar words share
a short prefix or suffix, so their paths share a state at that depth in the forward or the backward acceptor. Each such
state is the initial state of a partition: a task builds and minimizes the automaton reachable from it, composes it with
the transducer, and enumerates the accepted pairs. Oversized partitions are split recursively in the same way.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    overlay,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from shardfit.llm.arrays import run_offsets
from shardfit.llm.automata import Acceptor, find_one_edit_pairs
from shardfit.llm.documents import (
    KEY_COLUMNS,
    ascii_lower,
    left_join_by_key,
    select_keyed_texts,
    text_or_empty,
)
from shardfit.llm.staging import (
    require_positive,
    self_cleaning,
    get_shuffle_partitions,
    staged,
)
from shardfit.operators.lookups import broadcast_if_small

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_INITIAL_DEPTH = 3
_PAIRS_SCHEMA = "word string, n long, near string, near_n long"


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for every match of ``pattern``. Null texts produce no rows."""
    matches_df = docs.select(
        "doc_id",
        explode(regexp_extract_all(text_or_empty(), lit(pattern), 0)).alias("word"),
    )
    return matches_df.withColumn("word", ascii_lower(col("word")))


@self_cleaning
def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    partition_points: int = 1 << 17,
) -> DataFrame:
    """Count the ``word`` column and return each word that meets ``min_length`` and ``min_count`` with its group.

    ``n`` is the word's row count, and ``n_near`` is the number of words that differ from it by one inserted, deleted or
    substituted code point. ``form`` is the most frequent of those and ``form_n`` its count, provided that count is at
    least ``dominance`` times ``n``; otherwise both are null. ``root`` is the canonical spelling at the end of the chain
    of forms, and identifies the group.

    Null words are skipped, duplicate rows are all counted, and words are compared in full regardless of length. Ties
    between equally frequent forms go to the first in code-point order. Other columns are ignored, and empty input gives
    empty output.

    :param partition_points: see :func:`find_similar_words`.
    """
    require_positive(min_length=min_length, min_count=min_count)
    if not dominance > 1:
        raise ValueError(f"dominance must exceed 1, got {dominance}")
    counts_df = (
        occurrences.select("word")
        .where(length("word") >= min_length)
        .groupBy("word")
        .count()
    )
    vocabulary_df = staged(counts_df.where(col("count") >= min_count).toDF("word", "n"))
    top_neighbour = F.min(struct((-col("near_n")).alias("rarity"), "near", "near_n"))
    neighbours_df = (
        find_similar_words(vocabulary_df, partition_points)
        .groupBy("word")
        .agg(count("*"), top_neighbour)
    )
    is_variant = col("best.near_n") >= dominance * col("n")
    forms_df = vocabulary_df.join(
        neighbours_df.toDF("word", "n_near", "best"), "word", "left"
    ).select(
        "word",
        when(is_variant, col("best.near")).alias("form"),
        when(is_variant, col("best.near")).otherwise(col("word")).alias("root"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_variant, col("best.near_n")).alias("form_n"),
    )
    return _resolve_roots(staged(forms_df))


def normalize_spelling(
    docs: DataFrame, spellings: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Add ``respelled_text``, with every variant replaced by its root, and the replacement count ``n_respelled``.

    ``spellings`` maps a lowercase ``word`` to its ``root``, as returned by :func:`group_spellings`, and may be any size.
    If a variant is uppercase or capitalized, the same case is applied to the ASCII letters of its root. Everything else
    is unchanged, including null and empty texts. Texts are rewritten in full regardless of length, and duplicate rows
    get the same result. A word with multiple roots uses the first in code-point order. Other columns pass through, and
    empty input gives empty output.
    """
    variants_df = staged(
        spellings.where(col("word") != col("root"))
        .groupBy("word")
        .agg(F.min("root").alias("root"))
    )
    num_variants, max_row_bytes = variants_df.agg(
        count("*"), F.max(octet_length(concat("word", "root")))
    ).first()
    words = regexp_extract_all(text_or_empty(), lit(pattern), 0)
    tokens_df = select_keyed_texts(docs).select(
        *KEY_COLUMNS, posexplode(words).alias("place", "written")
    )
    tokens_df = tokens_df.withColumn("word", ascii_lower(col("written")))
    matched_df = tokens_df.join(
        broadcast_if_small(variants_df, (max_row_bytes or 0) // 8 + 4, num_variants),
        "word",
    )
    correction = struct("place", _match_case(col("root"), col("written")).alias("word"))
    corrections_df = staged(
        matched_df.groupBy(KEY_COLUMNS).agg(
            sort_array(collect_set(correction)).alias("respelled_text")
        )
    )
    corrections = col("respelled_text")
    text = col("text").cast("string")
    return left_join_by_key(docs, corrections_df).withColumns(
        {
            "respelled_text": when(corrections.isNull(), text).otherwise(
                _splice_corrections(split(text, pattern), words, corrections)
            ),
            "n_respelled": coalesce(array_size(corrections), lit(0)).cast("long"),
        }
    )


def find_similar_words(
    vocabulary_df: DataFrame, partition_points: int = 1 << 17
) -> DataFrame:
    """Return one row per ``word`` and ``near`` word at edit distance 1, with their counts ``n`` and ``near_n``.

    :param vocabulary_df: a materialized table of distinct ``word`` values and their counts ``n``.
    :param partition_points: the number of code points above which a partition is split. Does not affect the result.
    """
    require_positive(partition_points=partition_points)
    partitioned_df = reduce(
        DataFrame.union, _partition_vocabulary(vocabulary_df, partition_points)
    )
    num_tasks = get_shuffle_partitions(vocabulary_df.sparkSession)
    num_code_points = partitioned_df.agg(F.sum(length("rest") + 1)).first()[0] or 0
    bucket = pmod(
        xxhash64("start"),
        lit(num_tasks * (num_code_points // (partition_points * num_tasks) + 1)),
    ).cast("int")
    buckets = (
        partitioned_df.withColumn("bucket", bucket)
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
    )
    symmetric_pairs_expr = "stack(2, word, n, near, near_n, near, near_n, word, n) AS (word, n, near, near_n)"
    # Deduplicate, because a pair with an edit in the middle matches on both its prefix and its suffix.
    return (
        buckets.applyInArrow(_find_pairs_in_bucket, _PAIRS_SCHEMA)
        .selectExpr(symmetric_pairs_expr)
        .repartition("word")
        .distinct()
    )


def _partition_vocabulary(
    vocabulary_df: DataFrame, max_code_points: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of words with a partition key ``start`` (the path to an initial state) and the remainder ``rest``.

    Oversized partitions are split by extending the key with half of each remainder, which skips past long common
    prefixes and separates words by length.
    """
    pending_df = vocabulary_df.select(
        lit("").alias("start"), col("word").alias("rest"), "word", "n"
    )
    for max_depth in chain([_INITIAL_DEPTH], repeat(math.inf)):
        keyed_df = staged(_extend_partition_keys(pending_df, max_depth))
        sizes_df = (
            keyed_df.where(col("depth") > 0)
            .groupBy("start")
            .agg(F.sum(length("rest") + 1), count("*"))
        )
        hot_keys_df = staged(
            sizes_df.toDF("start", "points", "words")
            .where(f"points > {max_code_points} AND words > 2")
            .select("start")
        )
        num_hot_keys, max_key_length = hot_keys_df.agg(
            count("*"), F.max(length("start"))
        ).first()
        if not num_hot_keys:
            yield keyed_df.drop("depth")
            return
        hot_keys_df = broadcast_if_small(hot_keys_df, max_key_length, num_hot_keys)
        yield keyed_df.drop("depth").join(hot_keys_df, "start", "left_anti")
        pending_df = keyed_df.join(hot_keys_df, "start", "left_semi")


def _extend_partition_keys(words_df: DataFrame, max_depth: float) -> DataFrame:
    """Move ``depth`` code points from ``rest`` into the partition key, once as a prefix and once as a suffix.

    Two similar words share one of these keys if ``depth`` is at most half the shorter ``rest``. A word may be the longer
    of a pair, so the depth for a remainder one code point shorter is also used.
    """
    rest, depth = col("rest"), col("depth")
    depths = (
        least(lit(max_depth), greatest(length(rest) - deletions, lit(0)) / 2).cast(
            "int"
        )
        for deletions in (0, 1)
    )
    directions_df = words_df.select(
        "start",
        "word",
        "n",
        posexplode(array(rest, reverse(rest))).alias("way", "rest"),
    )
    return directions_df.withColumn(
        "depth", explode(array_distinct(array(*depths)))
    ).select(
        concat("start", "way", depth, lit(":"), F.left(rest, depth)).alias("start"),
        substr(rest, depth + 1).alias("rest"),
        "word",
        "n",
        "depth",
    )


def _find_pairs_in_bucket(bucket: pa.Table) -> pa.Table:
    rows = bucket.sort_by([("start", "ascending"), ("rest", "ascending")])
    remainders = rows["rest"].to_pylist()
    pair_indices = [np.zeros(0, np.int64)]
    partition_ids = (
        rows["start"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    for start, stop in pairwise(run_offsets(partition_ids).tolist()):
        if stop - start > 1:
            ranks = chain.from_iterable(
                find_one_edit_pairs(Acceptor(remainders[start:stop]))
            )
            pair_indices.append(start + np.fromiter(ranks, np.int64))
    left, right = (
        rows.select(["word", "n"]).take(indices)
        for indices in np.concatenate(pair_indices).reshape(-1, 2).T
    )
    return pa.table([*left.columns, *right.columns], ["word", "n", "near", "near_n"])


def _resolve_roots(words_df: DataFrame) -> DataFrame:
    """Resolve final roots by pointer jumping. Counts grow geometrically along a chain, so few iterations are needed."""
    while True:
        parents_df = (
            words_df.where(col("form").isNotNull())
            .select("word", "root")
            .toDF("root", "further")
        )
        if words_df.join(parents_df, "root", "left_semi").isEmpty():
            return words_df
        updated_df = words_df.join(parents_df, "root", "left").withColumn(
            "root", coalesce("further", "root")
        )
        words_df = staged(updated_df.select(words_df.columns))


def _match_case(word: Column, original: Column) -> Column:
    uppercase = translate(word, string.ascii_lowercase, string.ascii_uppercase)
    capitalized = overlay(word, F.left(uppercase, lit(1)), 1, 1)
    return (
        when(~original.rlike("^[A-Z]"), word)
        .when(original.rlike("[a-z]"), capitalized)
        .otherwise(uppercase)
    )


def _splice_corrections(
    separators: Column, words: Column, corrections: Column
) -> Column:
    """Rebuild the text from its separators and words, applying ``corrections``, which must be sorted by ``place``."""

    def pad_with_nulls(correction: Column, index: Column) -> Column:
        num_skipped = (
            correction["place"]
            - coalesce(get(corrections, index - 1)["place"], lit(-1))
            - 1
        )
        return array_append(
            array_repeat(lit(None).cast("string"), num_skipped), correction["word"]
        )

    corrected_words = zip_with(
        flatten(transform(corrections, pad_with_nulls)),
        words,
        lambda new, old: coalesce(new, old),
    )
    return array_join(
        zip_with(
            separators, corrected_words, lambda sep, word: concat_ws("", sep, word)
        ),
        "",
    )
