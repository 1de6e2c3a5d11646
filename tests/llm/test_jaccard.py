"""Tests for the Jaccard similarity join and connected components."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, create_map, lit

from shardfit.llm import jaccard
from shardfit.llm.components import connected_components
from shardfit.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from shardfit.operators.lookups import small_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_input,
    to_multiset,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def get_jaccard_components(spark, texts, similarity=SimilarityConfig()):
    result = find_near_duplicate_groups(
        create_documents_df(spark, texts.items()), similarity
    ).collect()
    return {row.doc_id: (row.n_shingles, row.component_id) for row in result}


def generate_templated_texts(count, block_words):
    """Generate texts of 14 blocks with 4 variants each. Every tenth text copies the previous one and resamples its last block."""
    rng = random.Random(0)
    blocks = [
        [generate_text(4 * i + k, block_words) for k in range(4)] for i in range(14)
    ]
    doc_blocks = []
    for doc_id in range(count):
        sampled_blocks = [rng.choice(variants) for variants in blocks]
        doc_blocks.append(
            [*doc_blocks[-1][:-1], sampled_blocks[-1]]
            if doc_id % 10 == 9
            else sampled_blocks
        )
    return dict(enumerate(map(" ".join, doc_blocks)))


def test_connected_components_of_path_star_and_loops(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [
        *pairwise(path),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    expected = brute_force.components([node for edge in edges for node in edge], edges)
    actual = connected_components(small_table(spark, edges, "a long, b long")).collect()
    assert to_multiset(actual) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(1, 75, 4), SimilarityConfig(2, 50, 1)], ids=str
)
def test_components_match_brute_force_with_high_frequency_tokens(spark, similarity):
    rng = random.Random(1)
    vocabulary = "abcdefghijklmn"[: 14 // similarity.width]
    texts = {
        doc_id: " ".join(rng.choices(vocabulary, k=rng.randint(0, 14)))
        for doc_id in range(160)
    }
    expected = brute_force.jaccard_groups(texts, similarity.width, similarity.percent)
    assert 20 < len({root for _, root in expected.values()}) < 155
    assert get_jaccard_components(spark, texts, similarity) == expected


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    base_text = generate_text(1, 150)
    footer = generate_text(2, 60)
    texts = {
        k: (
            replace_random_words(base_text, k, k % 3)
            if k < 300
            else f"{generate_text(k, 60)} {footer}"
        )
        for k in range(450)
    }
    assert get_jaccard_components(spark, texts) == brute_force.jaccard_groups(texts)
    assert sum(candidate_counts) < 2 * len(texts)


@pytest.mark.parametrize(("count", "block_words"), [(400, 40), (120, 400)])
def test_templated_texts_produce_few_candidate_pairs(
    spark, monkeypatch, count, block_words
):
    candidate_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    monkeypatch.setattr(jaccard, "_BLOCK_NODES", 16)
    texts = generate_templated_texts(count, block_words)
    assert get_jaccard_components(spark, texts) == brute_force.jaccard_groups(texts)
    assert candidate_counts[-1] < 0.002 * count * (count - 1) / 2


def test_additional_orderings_prune_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_can_overlap_enough", lambda similarity: lit(True))
    *_, shingle_sets = jaccard._build_index(
        create_documents_df(spark, generate_templated_texts(200, 40).items()),
        SimilarityConfig(),
    )
    postings = jaccard._build_postings(shingle_sets, SimilarityConfig()).withColumn(
        "root", col("node")
    )
    pair_counts = [
        jaccard._pairs_across_components(
            postings, shingle_sets, SimilarityConfig(orders=k)
        ).count()
        for k in (1, 2, 3)
    ]
    assert all(current < 0.85 * previous for previous, current in pairwise(pair_counts))


def test_row_kept_for_duplicate_key_is_independent_of_input_order(spark):
    rows = (
        [(1, generate_text(1, 30), "aa", source) for source in ("a", None, "c", "d")]
        + [(2, generate_text(1, 30))] * 2
        + [(3, "x")]
    )
    input_dfs = (
        create_documents_df(spark, ordered_rows, partitions=1)
        for ordered_rows in (rows, rows[::-1])
    )
    deduplicated_dfs = [
        drop_near_duplicates(df.withColumn("tags", create_map("lang", "n_chars")))
        for df in input_dfs
    ]
    forward_result, reversed_result = (
        sorted(df.select("doc_id", "source").collect()) for df in deduplicated_dfs
    )
    assert forward_result == reversed_result and [
        row.doc_id for row in forward_result
    ] == [1, 3]


def test_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    texts = {
        k: replace_random_words(generate_text(k % 2, 90), k, k % 5) for k in range(60)
    } | {60: None, 61: generate_text(61, 50)}
    shingle_sets = {
        doc_id: frozenset(brute_force.shingles(text)) for doc_id, text in texts.items()
    }
    members, edges = jaccard_join(create_documents_df(spark, texts.items()))
    classes = {
        (row.class_id, shingle_sets[row.doc_id])
        for row in members.where("class_id IS NOT NULL").collect()
    }
    assert (
        len(classes) == len(dict(classes)) == len({shingles for _, shingles in classes})
    )
    pairs = [
        (frozenset([a, b]), len(a & b) / len(a | b))
        for a, b in combinations(set(shingle_sets.values()), 2)
    ]
    actual = [
        (frozenset([dict(classes)[a], dict(classes)[b]]), similarity)
        for a, b, similarity in edges.collect()
    ]
    assert (
        to_multiset(actual) == to_multiset(pair for pair in pairs if pair[1] >= 0.75)
        and len(actual) > 50
    )


def test_links_are_counted_per_row(spark):
    rows = [
        *(row[:2] for row in EDGE_CASE_ROWS),
        *(
            (100 + k, replace_random_words(generate_text(8, 90), k, k % 4))
            for k in range(30)
        ),
    ]
    shingle_sets = [brute_force.shingles(text) for _, text in rows]
    counts = [
        sum(
            b is not a and 100 * len(a & b) >= 75 * len(a | b) > 0 for b in shingle_sets
        )
        for a in shingle_sets
    ]
    docs = create_documents_df(spark, rows, clashing=True)
    result = jaccard_join(docs).with_link_counts()
    assert to_multiset(
        result.select("doc_id", "text", "n_links").collect()
    ) == to_multiset((*row, n) for row, n in zip(rows, counts))
    assert_preserves_input(result, docs, "class_id", "n_links")


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(30, 60).split()
    cases = [
        (30, " ".join(words[:44]), 30),
        (31, " ".join(words[:34]).upper(), 30),
        (32, " ".join(words[:27]), 30),
        (33, " ".join(words[15:44]), 33),
        (34, "ONE\n", 4),
        (35, "É a", 35),
        (36, "é a", 36),
        (37, generate_text(12, 60), 37),
    ]
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *(row[:2] for row in cases)], clashing=True
    )
    result = find_near_duplicate_groups(docs)
    roots = {generate_text(8, 90): -8, generate_text(12, 60): 37}
    expected = [
        *(
            (doc_id, text, roots.get(text, doc_id))
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ),
        *cases,
    ]
    assert to_multiset(
        result.select("doc_id", "n_shingles", "component_id").collect()
    ) == to_multiset(
        (doc_id, len(brute_force.shingles(text)), root)
        for doc_id, text, root in expected
    )
    assert_preserves_input(result, docs, "n_shingles", "component_id")


def test_empty_table(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


@pytest.mark.parametrize(
    "invalid", [{"width": 0}, {"percent": 101}, {"orders": 0}], ids=str
)
def test_rejects_invalid_similarity_config(invalid):
    with pytest.raises(ValueError, match=next(iter(invalid))):
        SimilarityConfig(**invalid)
