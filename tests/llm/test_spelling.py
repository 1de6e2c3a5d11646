"""Tests for spelling variant grouping and the automata used to find variants."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shardfit.llm import spelling
from shardfit.llm.automata import Acceptor, find_one_edit_pairs
from shardfit.llm.spelling import (
    LATIN_WORD_PATTERN,
    group_spellings,
    find_similar_words,
    normalize_spelling,
    extract_word_occurrences,
)
from shardfit.operators.lookups import small_table
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_input,
    to_multiset,
    create_documents_df,
)
from tests.support.frames import NO_BROADCAST

VOCABULARIES = st.sets(st.text("abé", max_size=5), min_size=1, max_size=60).map(sorted)


@settings(deadline=None, derandomize=True)
@given(VOCABULARIES)
def test_acceptor_has_one_state_per_distinct_suffix_set(words):
    prefixes = {word[:length] for word in words for length in range(len(word) + 1)}
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for prefix in prefixes
    }
    assert len(Acceptor(words).arcs) == len(suffix_sets)


@settings(deadline=None, derandomize=True)
@given(VOCABULARIES)
def test_composition_accepts_each_one_edit_pair_once(words):
    actual = [
        sorted((words[left], words[right]))
        for left, right in find_one_edit_pairs(Acceptor(words))
    ]
    neighbours = brute_force.find_edit_neighbours(set(words))
    assert to_multiset(actual) == to_multiset(
        (word, other) for word in words for other in neighbours[word] if word < other
    )


def test_dense_vocabulary_matches_brute_force(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("ab😀", [6, 2, 1], k=rng.randint(1, 9)))
        for _ in range(6000)
    ]
    words_df = small_table(spark, [*zip(words), (None,)], "word string")
    expected = brute_force.spelling_groups(words, 1, 1, 2)
    assert sum(form not in (None, root) for _, form, root, *_ in expected) > 100
    assert to_multiset(
        group_spellings(words_df, min_length=1, min_count=1, dominance=2).collect()
    ) == to_multiset(expected)


def test_skewed_partitions_are_split_without_losing_pairs(spark):
    rng = random.Random(1)
    stems = ["".join(rng.choices("abcde", k=rng.randint(0, 5))) for _ in range(900)]
    words = {
        f"internationali{stem}sation" if i % 2 else stem + "ing"
        for i, stem in enumerate(stems)
    }
    vocabulary_df = small_table(
        spark, [(word, 1) for word in words], "word string, n long"
    )
    partitioned_dfs = list(spelling._partition_vocabulary(vocabulary_df, 300))
    sizes_df = (
        reduce(DataFrame.union, partitioned_dfs)
        .groupBy("start")
        .agg(F.sum(F.length("rest") + 1))
    )
    assert (
        len(partitioned_dfs) > 2 and max(size for _, size in sizes_df.collect()) <= 300
    )
    expected = [
        (word, other)
        for word, neighbours in brute_force.find_edit_neighbours(words).items()
        for other in neighbours
    ]
    assert to_multiset(
        find_similar_words(vocabulary_df, 300).select("word", "near").collect()
    ) == to_multiset(expected)


def test_single_letter_runs_have_bounded_replication(spark):
    vocabulary_df = spark.range(6, 600).selectExpr(
        "repeat('a', int(id)) AS word", "1L AS n"
    )
    assert (
        sum(df.count() for df in spelling._partition_vocabulary(vocabulary_df, 2000))
        < 8 * 600
    )


def test_grouping_handles_edge_cases_ties_and_chains(spark):
    counts = {
        "Spelling": 125,
        "speling": 25,
        "spelig": 5,
        "spellingz": 26,
        "spellin": 4,
        "ÉCLAIRS": 5,
        "éclairs": 25,
    }
    counts |= {"colour": 5, "colours": 30, "colourz": 30, "color": 99}
    text = "-1".join(Counter(counts).elements())
    rows = [*EDGE_CASE_ROWS, (None, text)]
    docs_df = create_documents_df(spark, rows, clashing=True).withColumns(
        {"word": lit("extra"), "n": lit(0)}
    )
    actual = group_spellings(
        extract_word_occurrences(docs_df).withColumn("count", lit(9))
    ).collect()
    tokens = [token for row in rows for token in brute_force.latin_tokens(row[1])]
    assert to_multiset(actual) == to_multiset(brute_force.spelling_groups(tokens))
    assert {
        ("spelig", "speling", "spelling", 5, 1, 25),
        ("spellingz", None, "spellingz", 26, 1, None),
        ("Éclairs", "éclairs", "éclairs", 5, 1, 25),
        ("colour", "colours", "colours", 5, 2, 30),
    } <= set(to_multiset(actual))


def test_long_words_are_compared_without_truncation(spark):
    long_word = "a" * 50_000
    words_df = small_table(
        spark,
        [(long_word,)] * 5 + [(long_word[1:],), (long_word[2:] + "bb",)],
        "word string",
    )
    actual = [
        (row.n, row.n_near, row.root == long_word)
        for row in group_spellings(words_df, min_count=1).collect()
    ]
    assert sorted(actual) == [(1, 0, False), (1, 1, True), (5, 1, True)]


def test_empty_input(no_docs):
    assert group_spellings(extract_word_occurrences(no_docs)).collect() == []


def test_rejects_dominance_that_allows_cycles(no_docs):
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(extract_word_occurrences(no_docs), dominance=1)


def test_normalization_with_detected_groups_corrects_typos(spark):
    # The typos are synthetic.
    clean = "Separate the\tLIBRARY,  library's 日本語 "
    misspelled = "Seperate the\tLIBARY,  libary's 日本語 "
    docs_df = create_documents_df(spark, enumerate([clean] * 25 + [misspelled] * 5))
    result_df = normalize_spelling(
        docs_df, group_spellings(extract_word_occurrences(docs_df))
    ).select("respelled_text", "n_respelled")
    assert to_multiset(result_df.collect()) == {(clean, 0): 25, (clean, 3): 5}


@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCAST], ids=["broadcast", "joined"]
)
def test_normalization_matches_regex_substitution_on_edge_cases(
    spark, configure, session_settings
):
    configure(session_settings)
    roots = {"ka": "kah", "ne": "n", "one": "1", "café": "cafe", "s": "is"}
    rows = [*EDGE_CASE_ROWS, (11, " ".join([LONG_TEXT] * 12))]
    ignored_mappings = [("ka", "later"), ("ti", "ti"), ("ro", None), (None, "mu")]
    docs_df = create_documents_df(spark, rows, clashing=True).withColumns(
        dict.fromkeys(["word", "N_RESPELLED"], lit("extra"))
    )
    result_df = normalize_spelling(
        docs_df,
        small_table(
            spark, [*roots.items(), *ignored_mappings], "word string, root string"
        ),
    )

    def normalize_with_regex(text):
        count = sum(
            word in roots for word in re.findall(LATIN_WORD_PATTERN, text or "")
        )
        return (
            text
            and re.sub(
                LATIN_WORD_PATTERN, lambda match: roots.get(match[0], match[0]), text
            ),
            count,
        )

    expected = to_multiset((row[0], *normalize_with_regex(row[1])) for row in rows)
    assert (
        to_multiset(
            result_df.select("doc_id", "respelled_text", "n_respelled").collect()
        )
        == expected
    )
    assert_preserves_input(result_df, docs_df, "respelled_text", "n_respelled")


def test_normalization_handles_empty_inputs(spark, no_docs, odd_docs):
    empty_groups_df = small_table(spark, [], "word string, root string")
    assert normalize_spelling(no_docs, empty_groups_df).collect() == []
    assert all(
        (row.respelled_text, row.n_respelled) == (row.text, 0)
        for row in normalize_spelling(odd_docs, empty_groups_df).collect()
    )
