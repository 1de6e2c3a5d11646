"""Tests for stratified sharding and the underlying range-based ordering."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shardfit.llm import ordering
from shardfit.llm.ordering import with_key_ranges, with_running_total
from shardfit.llm.sharding import assign_shards, write_shards
from tests.llm.brute_force import spark_xxhash64
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_input,
    to_multiset,
    create_documents_df,
)

SOURCE_SIZES = {"hot": 601, "middle": 300, None: 97, "rare": 5}
ROWS = [
    (k, f"text {k}", "aa", source)
    for k, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def assert_contiguous_and_balanced(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_running_total_splits_hot_key_across_ranges(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 < 2, 5, id % 11) AS hot", "-id AS tie", "id % 7 AS weight"
    )
    ranged_df, num_ranges = with_key_ranges(skewed_df, ["hot", "tie"])
    assert (
        num_ranges > 1
        and ranged_df.groupBy("key_range").count().agg(F.max("count")).first()[0] < 1500
    )
    rows = sorted(
        with_running_total(skewed_df, ["hot", "tie"], "weight", "before").collect()
    )
    assert [row.before for row in rows] == list(
        accumulate((row.weight for row in rows[:-1]), initial=0)
    )


def test_range_count_increases_with_row_size(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_RANGE_BYTES", 500_000)
    assert (
        with_key_ranges(spark.range(10_000), ["id"])[1]
        < 5
        < 15
        < with_key_ranges(spark.range(10_000), ["id"], 1000)[1]
    )


def test_shards_and_slots_match_reference_interleaving(spark):
    ranked = []
    for source in SOURCE_SIZES:
        shuffled = sorted(
            (spark_xxhash64(*row[:2], salt=3), row[0])
            for row in ROWS
            if row[3] == source
        )
        ranked += [
            ((rank + 0.5) / len(shuffled), spark_xxhash64(source, salt=3), k)
            for rank, (_, k) in enumerate(shuffled)
        ]
    expected, shard_sizes = [], Counter()
    for position, (*_, doc_id) in enumerate(sorted(ranked)):
        shard = position * 7 // len(ROWS)
        expected.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    sharded_df = assign_shards(create_documents_df(spark, ROWS), 7, seed=3)
    assert to_multiset(
        sharded_df.select("doc_id", "shard", "slot").collect()
    ) == to_multiset(expected)


def test_shards_preserve_source_proportions_regardless_of_partitioning(
    spark, configure
):
    rows = assign_shards(create_documents_df(spark, ROWS), 7).collect()
    assert_contiguous_and_balanced(rows, 7)
    shard_source_counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(shard_source_counts[shard, source] - size / 7) < 2
        for shard in range(7)
        for source, size in SOURCE_SIZES.items()
    )
    configure({"spark.sql.shuffle.partitions": 5})
    assert to_multiset(
        assign_shards(create_documents_df(spark, ROWS[::-1], partitions=2), 7).collect()
    ) == to_multiset(rows)


def test_shards_depend_on_seed_and_are_written_in_slot_order(spark, tmp_path):
    doc_id_sets = []
    for seed in (1, 2):
        write_shards(
            assign_shards(create_documents_df(spark, ROWS), 2, seed=seed),
            f"{tmp_path}/{seed}",
        )
        shard_table = pq.read_table(f"{tmp_path}/{seed}/shard=0")
        assert shard_table["slot"].to_pylist() == list(range(502))
        doc_id_sets.append(set(shard_table["doc_id"].to_pylist()))
    assert 200 < len(doc_id_sets[0] & doc_id_sets[1]) < 300


def test_handles_edge_case_rows_and_more_shards_than_rows(odd_docs):
    result = assign_shards(odd_docs, 20)
    rows = result.collect()
    assert_contiguous_and_balanced(rows, 20)
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert_preserves_input(result, odd_docs, "shard", "slot")


def test_handles_empty_input(no_docs):
    assert assign_shards(no_docs, 4).collect() == []
